-- uses: session_changes as versions, ranked_versions
SELECT * FROM ranked_versions
