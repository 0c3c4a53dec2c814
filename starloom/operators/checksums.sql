-- uses: typed_staging
-- Unsigned CRC-32 of each distinct joined store or supplier text, computed byte by byte.
WITH texts AS (
    SELECT store_text AS s FROM typed_staging
    UNION
    SELECT supplier_text FROM typed_staging
)
SELECT s AS text,
       xor(list_reduce(
             list_transform(range(octet_length(encode(s))),
                            lambda i: ('0x' || substr(hex(encode(s)), 2 * i::INT + 1, 2))::BIGINT),
             lambda a, b: list_reduce(range(8), lambda x, k: xor(x >> 1, (x & 1) * 3988292384), xor(a, b)),
             4294967295::BIGINT),
           4294967295) AS checksum
FROM texts
