"""Licence statement detection using only built-in Spark functions.

`paragraphs` splits texts and extracts word n-grams, `model` fits a licence family classifier on
`examples`, and `scan` applies it and checks the predictions against the `templates`.
"""
