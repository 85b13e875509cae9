WITH p AS (
  SELECT url, fetched_at,
    translate(nullif(regexp_extract(html, '<span[^>]*class="(?:[^"]*\s)?documentModified(?:\s[^"]*)?"[^>]*>.*?<span[^>]*class="(?:[^"]*\s)?value(?:\s[^"]*)?"[^>]*>(.*?)</span>', 1, 's'), ''), 'h', ':') AS stamp
  FROM publisher_pages WHERE http_status = 200)
SELECT url, stamp, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS fetches
FROM p WHERE stamp IS NOT NULL GROUP BY ALL
