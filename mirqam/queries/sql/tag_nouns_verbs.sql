-- Every distinct raw word of the human texts with its noun and verb flags and its frequency.
WITH {{with_style}}
SELECT tag.word, tag.is_noun, tag.is_verb, count(*) AS count
FROM (SELECT unnest(tags) AS tag FROM tagged WHERE in_corpus AND label = 'human')
GROUP BY ALL
