SELECT crawl_id, url, block_pos, product_handle,
       regexp_extract_all(block, '\n\s*id\s*:\s*["''](\d{8,})["'']', 1)[1] AS product_id,
       regexp_extract_all(block, 'title\s*:\s*`(.*?)`[\s\S]*?variants\s*:', 1)[1] AS product_title_he,
       regexp_extract_all(block, 'availableForSale\s*:\s*(true|false)', 1)[1] AS product_available,
       replace(regexp_extract_all(block, price_range, 1)[1], ',', '') AS price_max,
       replace(regexp_extract_all(block, price_range, 2)[1], ',', '') AS price_min,
       regexp_extract_all(block, 'publishedAt\s*:\s*`(.*?)`', 1)[1] AS published_at,
       coalesce(array_to_string([
           trim(trim(regexp_replace(tag, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '"'), '''')
           FOR tag IN split(regexp_extract_all(block, 'tags\s*:\s*\[([^\]]*)\]', 1)[1], ',')
       ], ', '), '') AS tags
FROM (
    SELECT *, 'priceRange\s*:\s*\{\s*maxVariantPrice\s*:\s*\{\s*amount\s*:\s*`?([\d.,]+)`?\s*\},'
              || '\s*minVariantPrice\s*:\s*\{\s*amount\s*:\s*`?([\d.,]+)' AS price_range
    FROM blocks
)
