-- uses: rejects
SELECT topic, "partition", "offset", value, error FROM rec_errors WHERE error IS NOT NULL
