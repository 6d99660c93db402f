"""DataFrame-to-DataFrame operators of the sensor analytics chain."""
