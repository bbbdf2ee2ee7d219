-- Each human text's tokens without stop words, unstemmed, and how many were removed.
WITH {{with_words}}
SELECT record_id, kept AS tokens, (len(human_texts.tokens) - len(kept))::INT AS removed
FROM human_texts
