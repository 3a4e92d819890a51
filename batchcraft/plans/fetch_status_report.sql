-- Fetch outcomes per crawl segment.
SELECT segment,
       count(*) AS fetches,
       count(*) FILTER (WHERE http_status BETWEEN 200 AND 299) AS ok,
       count(*) FILTER (WHERE http_status BETWEEN 300 AND 399) AS redirect,
       count(*) FILTER (WHERE http_status BETWEEN 400 AND 499) AS client_error,
       count(*) FILTER (WHERE http_status BETWEEN 500 AND 599) AS server_error,
       count(*) FILTER (WHERE http_status IS NULL) AS failed,
       count(body) AS with_body,
       count(DISTINCT url) AS distinct_urls
FROM crawl_fetches
GROUP BY segment
