SELECT *, coalesce(try_cast(collected_at AS TIMESTAMPTZ), TIMESTAMPTZ '2025-01-01 00:00:00+00') AS collected
FROM repo_snapshots WHERE repo_id IS NOT NULL
