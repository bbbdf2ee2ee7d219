-- Per UTC day of arrival, how much of the incoming human text the corpus has no word for.
WITH {{with_words}},
arrivals AS (
    SELECT make_timestamp(epoch_us(received_at))::DATE AS day, message_id,
           unnest(list_append(words, NULL)) AS word
    FROM distinct_messages
)
SELECT day, count(DISTINCT message_id) AS messages, count(word) AS tokens,
       count(word) FILTER (is_unseen) AS unseen_tokens,
       count(DISTINCT word) FILTER (is_unseen) AS unseen_types,
       if(tokens > 0, unseen_tokens / tokens, 0) AS unseen_rate
FROM (SELECT *, word NOT IN (SELECT word FROM human_words) AS is_unseen FROM arrivals)
GROUP BY day
