-- The mean lexical density and formality of incoming texts, per day of editing and label.
WITH {{with_style}}
SELECT make_timestamp(epoch_us(edited_at))::DATE AS day, label, count(*) AS texts,
       avg(f86_lexical_density) AS mean_lexical_density,
       avg(f107_formality_score) AS mean_formality
FROM style
WHERE edited_at IS NOT NULL
GROUP BY day, label
