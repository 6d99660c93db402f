"""Secret scan; all credentials here are made up for the test."""

import hashlib

from airpanel.llm.secrets import common_words, find_secrets, fit_forest, secret_candidates


def test_forest_keeps_secrets_and_removes_false_findings(spark):
    rows = []
    for i in range(400):
        digest = hashlib.sha256(str(i).encode()).hexdigest()[:32]
        text = (f"the file has password = '{digest}' set in it", "a very " + "longcompoundword" * 2 + " in the text", f"fixed in commit {digest} of the file")[i % 3]
        rows.append((i, text, "src/config" if i % 3 == 0 else None, i % 3 == 0))
    docs = spark.createDataFrame(rows + [(None, None, None, None), (401, "", None, None)], "doc_id long, text string, path string, secret boolean")
    candidates = secret_candidates(docs, common_words(docs), path_col="path").checkpoint()
    assert candidates.count() == 400
    findings = candidates.select("doc_id", "start").join(docs.select("doc_id", "secret"), "doc_id")
    forest = fit_forest(candidates, findings.where("doc_id < 200"))
    assert {r.doc_id for r in find_secrets(candidates, forest).where("doc_id >= 200").collect()} == {i for i in range(200, 400) if i % 3 == 0}
    assert fit_forest(candidates, findings.limit(0)) is None and find_secrets(candidates, None).count() == 400
    assert secret_candidates(docs.limit(0), common_words(docs.limit(0))).count() == 0
