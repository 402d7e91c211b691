-- uses: envelopes, service_logs
WITH lines AS (SELECT unnest(string_split(extra_information, chr(10))) AS l FROM service_logs),
frames AS (SELECT rtrim(regexp_replace(l, '^[ \t]*at ', ''), ' ' || chr(9) || chr(13)) AS frame
           FROM lines WHERE regexp_matches(l, '^[ \t]*at ')),
c AS (SELECT frame, count(*) AS occurrences FROM frames GROUP BY frame)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, frame) AS INTEGER) AS rank, frame, occurrences
FROM c QUALIFY rank <= 20
