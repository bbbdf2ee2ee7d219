-- The bucket of each term in `terms`: 32-bit MurmurHash3 with seed 42, signed, modulo 5000.
term_blocks AS (
    SELECT term, strlen(term) AS size,
           list_transform(
               regexp_extract_all(hex(encode(term)), '.{1,8}'),
               lambda block: ('0x' || block[7:8] || block[5:6] || block[3:4] || block[1:2])
                   ::UBIGINT::HUGEINT * 3432918353 % 4294967296
           ) AS scaled,
           list_transform(
               scaled, lambda k: ((k << 15) % 4294967296 | (k >> 17)) * 461845907 % 4294967296
           ) AS blocks
    FROM (SELECT DISTINCT term FROM terms)
),
term_buckets AS (
    SELECT term,
           list_reduce(
               list_prepend(42::HUGEINT, blocks[1:size // 4]),
               lambda h, k: (((xor(h, k) << 13) % 4294967296 | (xor(h, k) >> 19)) * 5 + 3864292196)
                   % 4294967296
           ) AS body,
           xor(xor(body, coalesce(blocks[size // 4 + 1], 0)), size::HUGEINT) AS h0,
           xor(h0, h0 >> 16) * 2246822507 % 4294967296 AS h1,
           xor(h1, h1 >> 13) * 3266489909 % 4294967296 AS h2,
           xor(h2, h2 >> 16) AS unsigned,
           (((unsigned - (unsigned >> 31) * 4294967296) % 5000 + 5000) % 5000)::INT AS bucket
    FROM term_blocks
),
hashed AS (SELECT terms.*, bucket FROM terms JOIN term_buckets USING (term))
