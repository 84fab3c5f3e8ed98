"""PII detection and redaction using only built-in Spark functions.

`candidates` generates spans, `model` scores them with boosted trees trained on `examples`, and
`redaction` selects and replaces them. Applying the pipeline is a single projection with no shuffle.
"""
