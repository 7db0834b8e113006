-- uses: stored_sessions as versions, ranked_versions
SELECT * FROM ranked_versions
