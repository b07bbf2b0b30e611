-- The key of every member name in use: MurmurHash3 (x86, 32 bits, seed 42) written out, in the
-- variant that mixes each left-over byte in as a sign-extended block of its own.
WITH names AS (
    SELECT unnest([browser_name, os_name]) AS member FROM agent_families
    UNION SELECT lower(alpha_2) FROM country_file_scan
    UNION SELECT string_split(string_split(current_url, '/')[3], '.')[-1] FROM behavior_docs
), bytes AS (
    SELECT member, strlen(member) AS n, 4294967296::HUGEINT AS word,
           [('0x' || substr(hex(member), 2 * i + 1, 2))::INTEGER::HUGEINT FOR i IN range(strlen(member))] AS b
    FROM names WHERE member IS NOT NULL
), blocks AS (
    SELECT *, [b[i] + b[i + 1] * 256 + b[i + 2] * 65536 + b[i + 3] * 16777216 FOR i IN range(1, n - n % 4, 4)]
              || [CASE WHEN x < 128 THEN x ELSE x - 256 + word END FOR x IN b[n - n % 4 + 1:]] AS k0
    FROM bytes
), scrambled AS (
    SELECT *, [k * 3432918353 % word FOR k IN k0] AS k1,
           [(k * 32768 % word + k // 131072) * 461845907 % word FOR k IN k1] AS k2
    FROM blocks
), mixed AS (
    SELECT member, word,
           xor(list_reduce(list_prepend(42::HUGEINT, k2),
                           lambda h, k: ((xor(h, k) * 8192 % word + xor(h, k) // 524288) * 5 + 3864292196) % word),
               n::HUGEINT) AS h0
    FROM scrambled
), finished AS (
    SELECT *, xor(h0, h0 >> 16) * 2246822507 % word AS h1,
           xor(h1, h1 >> 13) * 3266489909 % word AS h2,
           xor(h2, h2 >> 16) AS h3
    FROM mixed
)
SELECT member, least(h3, word - h3)::BIGINT AS member_key FROM finished
