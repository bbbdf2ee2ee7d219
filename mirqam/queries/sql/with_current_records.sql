-- The newest version of each record's human text. Needs with_words.
current_records AS (
    FROM cleaned
    WHERE label = 'human'
    QUALIFY row_number() OVER (
        PARTITION BY record_id ORDER BY edited_at DESC NULLS LAST, message_id DESC NULLS LAST
    ) = 1
)
