-- uses: white_space
WITH RECURSIVE sightings AS (
    SELECT lower(trim(company_name, blanks)) AS company_key, job_id,
           if(trim(company_logo, blanks) <> '', company_logo, NULL) AS logo
    FROM remote_postings, white_space WHERE company_key <> ''
), uses AS (
    SELECT DISTINCT company_key, logo FROM sightings
), reachable AS (
    SELECT company_key, company_key AS reached FROM uses
    UNION
    SELECT reachable.company_key, other.company_key
    FROM reachable JOIN uses ON uses.company_key = reached JOIN uses other ON other.logo = uses.logo
), members AS (
    SELECT * FROM sightings
    JOIN (SELECT company_key, min(reached) AS cluster_key FROM reachable GROUP BY ALL) USING (company_key)
)
SELECT DISTINCT company_key, cluster_key,
       count(DISTINCT company_key) OVER (PARTITION BY cluster_key) AS cluster_names,
       count(DISTINCT job_id) OVER (PARTITION BY company_key) AS job_count,
       count(DISTINCT job_id) OVER (PARTITION BY cluster_key) AS cluster_jobs
FROM members
