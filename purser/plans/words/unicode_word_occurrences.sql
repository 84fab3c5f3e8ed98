-- The words of texts(owner, text), which the enclosing statement defines.
SELECT owner, unnest(words) AS word FROM $unicode_word_lists
