"""Rows on the edges of the cleaning rules, to be added to the sample tables.

All of them, the broken payloads and records included, are made up for the tests.
"""

import json
from datetime import date

from tests.support import at

NAN = float("nan")
DAY = date(2024, 3, 10)
YEAR_END = at("2024-12-31T23:59:59.999999")
MIDYEAR = at("2024-07-01")

TREND_POINTS = [
    (" PYTHON\t", "de\n", DAY, 80, True, MIDYEAR),
    ("python", "DE", DAY, 80, False, YEAR_END),
    ("python", "DE", DAY, 79, False, YEAR_END),
    ("python", "DE", DAY, None, False, YEAR_END),
    ("　", "DE", DAY, 5, None, YEAR_END),
    ("ÉLIXIR 🚀", "unknown", date(2023, 1, 1), 250, None, MIDYEAR),
    ("git", "UK", date(2022, 1, 2), -4, None, MIDYEAR),
    ("git", "UK", date(2024, 12, 16), 900, None, MIDYEAR),
    (None, None, None, None, None, YEAR_END),
]
SALARY_HISTORY = [
    (" IT-Jobs ", "France", date(2024, 6, 1), 90000.004),
    ("it-jobs", "France", date(2024, 6, 1), 35000.125),
    ("it-jobs", "France", date(2024, 6, 1), 1.005),
    ("it-jobs", "france", date(2024, 6, 1), 1.0),
    ("it-jobs", "France", date(2024, 6, 1), NAN),
    ("it-jobs", "France", date(2024, 6, 1), float("inf")),
    ("it-jobs", "France", date(2024, 6, 1), 1e13),
    ("debt-jobs", "Suisse", date(2024, 6, 1), -0.5),
    ("", "Suisse", None, 0.0),
]
SALARY_HISTOGRAMS = [
    ("IT-jobs ", "Italie", DAY, "", 0.0),
    ("it-jobs", "Italie", DAY, "", 0.0),
    ("it-jobs", "Italie", DAY, "10000", NAN),
    ("it-jobs", "Italie", DAY, None, 3.0),
    (None, None, None, None, None),
]
REPO_SNAPSHOTS = [
    (
        1,
        "Café-x.y z!",
        " Rust ",
        None,
        -5,
        None,
        3,
        0,
        None,
        "2024-06-30T23:30:00-01:00",
    ),
    (1, "older", "go", "topic", 9, 9, 9, 9, None, "2024-07-01T00:10:00"),
    (2, "a", "", "", 100, 0, 0, 0, at("2024-01-02"), "2023-05-05T05:05:05Z"),
    (
        2,
        "TEMPlate",
        None,
        "topic",
        1000,
        0,
        0,
        0,
        at("2030-01-01"),
        "2023-05-05T05:05:05.000000",
    ),
    (
        2**40,
        "🚀",
        "C++",
        "language",
        0,
        0,
        0,
        0,
        at("2015-01-03T00:00:01"),
        "not recorded",
    ),
    (-7, None, "c++", "language", 101, 0, 0, 0, at("2023-12-13"), "2023-12-31"),
    (None, "no id", "go", "topic", 1, 1, 1, 1, None, ""),
]
SURVEY_ANSWERS = [
    {"survey_year": 2023, "collected_at": YEAR_END, **answers}
    for answers in [
        {},
        {},
        {
            "country": " USA ",
            "salary_usd": "1000",
            "developer_type": ";Student",
            "languages_worked": "NaN",
        },
        {
            "country": "usa",
            "salary_usd": "999.999",
            "languages_worked": " ;SQL; ;SQL",
            "languages_want": "sql;NAN",
        },
        {
            "country": "",
            "salary_usd": "\t4.9999995e4 ",
            "education_level": "Bachelor, then a PhD",
        },
        {
            "country": "unknown",
            "salary_usd": "1000000",
            "developer_type": "Backend developer ;Other",
        },
        {
            "salary_usd": "1000000.01",
            "tools_tech_worked": "nan;Git",
            "education_level": "SELF-taught",
        },
        {"salary_usd": "5000d", "databases_worked": ";;", "languages_worked": "PYTHON"},
        {"salary_usd": "Infinity", "languages_worked": "工具"},
    ]
]
BOARD_POSTINGS = [
    ("", None, None, None, None, None, None, YEAR_END),
    (
        "u1",
        " Data Engineer (DevOps)\n",
        "Acme GmbH.",
        "Kyiv, Ukraine",
        "JS, js ,,JavaScript",
        " LEAD",
        "A B",
        MIDYEAR,
    ),
    ("u1", "edited", "ACME", "Paris", "go", "junior", "x", at("2023-12-31T23:59:59")),
    ("u2", "", "Ltd", "Oslo ,  Iceland ", " , ", "", "", at("2024-01-01")),
    (
        "u3",
        "unknown",
        "acme Inc Ltd",
        "reykjavik, iceland",
        "Terraform,K8s,rust",
        "full_time",
        None,
        MIDYEAR,
    ),
    (
        "u3",
        "unknown",
        "acme Inc Ltd",
        "reykjavik, iceland",
        "Terraform,K8s,rust",
        "full_time",
        None,
        MIDYEAR,
    ),
    (
        "u4",
        "Misleading Data Manager",
        " ",
        "France or Germany",
        "unknown",
        "Trainee",
        None,
        MIDYEAR,
    ),
    (None, "no url", "x", "Malta", "java", None, None, YEAR_END),
]
REMOTE_POSTINGS = [
    {
        "job_id": job_id,
        "fetched_at": YEAR_END,
        "job_title": " engineer\t",
        "job_type": "FULL time",
        **fields,
    }
    for job_id, fields in enumerate(
        [
            {"job_title": None, "job_type": None, "annual_salary_max": "10"},
            {
                "job_geo": "\tNorthern Ireland ",
                "annual_salary_min": "2500.5",
                "annual_salary_max": "3501.5",
            },
            {
                "job_geo": "Belfast, Northern Ireland",
                "annual_salary_min": "0",
                "annual_salary_max": "6e4",
            },
            {
                "annual_salary_min": "NaN",
                "annual_salary_max": "1e999",
                "job_tags": [],
                "salary_currency": "",
            },
            {
                "annual_salary_min": "-9",
                "annual_salary_max": "1",
                "job_tags": ["JS", None, " javascript", ""],
            },
            {
                "company_name": "Old Name",
                "company_logo": "one.png",
                "job_level": "Junior or Senior",
            },
            {
                "company_name": "NEW name ",
                "company_logo": "one.png",
                "job_level": "entry, mid",
            },
            {"company_name": "new name", "company_logo": "two.png"},
            {"company_name": "newest name", "company_logo": "two.png"},
            {"company_name": "loner", "company_logo": " "},
            {"company_name": "other loner", "company_logo": " "},
        ],
        start=-3,
    )
]


def make_api_response(response_id, endpoint, payload, **fields):
    """Build an API response row. Payloads other than strings and None are serialized as JSON."""
    return {
        "response_id": response_id,
        "run_id": -1,
        "endpoint": endpoint,
        "subject": "odd",
        "fetched_at": YEAR_END,
        "http_status": 200,
        "payload": (
            payload
            if payload is None or isinstance(payload, str)
            else json.dumps(payload)
        ),
        **fields,
    }


def history(salary_by_month):
    return {"__CLASS__": "Reply::HistoricalSalary", "month": salary_by_month}


API_RESPONSES = [
    make_api_response(-index, endpoint, payload)
    for index, (endpoint, payload) in enumerate(
        [
            (
                "salary_history",
                history({"2024-13": 1, "2024-1": 2, "2024-01-01": 3, "2024-02": "NaN"}),
            ),
            (
                "salary_history",
                history(
                    {
                        "2024-01": "1.5e3",
                        "2024-02": None,
                        "2024-03": True,
                        "2024-04": -2,
                    }
                ),
            ),
            ("salary_history", history({"2020-01": 5})),
            ("salary_history", json.dumps(history({})) + " trailing"),
            ("salary_history", {"exception": None, **history({})}),
            ("salary_history", {"__CLASS__": ["HistoricalSalary"]}),
            ("salary_history", "null"),
            ("salary_histogram", "{'__CLASS__': 'SalaryHistogram'}"),
            (
                "salary_histogram",
                {
                    "__CLASS__": "SalaryHistogram",
                    "histogram": {"x y": 0, "2": "7", "3": [1]},
                },
            ),
            (
                "repo_search_topic",
                {
                    "items": [
                        {"id": 1, "name": "as topic"},
                        {"id": 5, "stargazers_count": -3},
                    ]
                },
            ),
            (
                "repo_search_language",
                {
                    "items": [
                        7,
                        None,
                        {"id": "8"},
                        {"id": 1.5},
                        {"id": 1, "created_at": "x"},
                    ]
                },
            ),
            ("repo_search_language", {"items": {"id": 9}}),
            ("repo_info", {"has_wiki": None, "archived": True}),
            ("repo_commits", {"message": "not a list"}),
            ("repo_commits", [{"total": 3}, {"total": None}, {}, None]),
            ("repo_contributors", [{"login": "a"}, {"login": "a"}, None]),
            (
                "remote_jobs",
                {
                    "jobs": [
                        {"jobTitle": "no id"},
                        {"id": 1, "jobType": ["a", "b"], "jobIndustry": []},
                    ]
                },
            ),
            (
                "remote_jobs",
                {
                    "jobs": [
                        {
                            "id": 1,
                            "jobType": "[not a list",
                            "annualSalaryMin": 2.5,
                            "tags": [None],
                        }
                    ]
                },
            ),
            ("remote_jobs", '{"jobs": [{"id": 2}, {"id": 3'),
        ],
        start=1,
    )
]
SURVEY_CSV_RECORDS = [
    (file_id, record_no, 2020, YEAR_END, text)
    for file_id, record_no, text in [
        (-1, 0, '"Lang,""x""",LanguageWorkedWith, country,COUNTRY'),
        (-1, 1, '"a,""b""\nc"," C ;Go",x,"NA"'),
        (-1, 2, "short"),
        (-1, 3, "1,2,3,4,"),
        (-1, 4, ""),
        (-1, 5, '"","""",None,none'),
        (-2, 1, "a file without a header"),
    ]
]
RUN_LOGS = [
    {
        "log_id": log_id,
        "script_name": "all",
        "start_datetime": YEAR_END,
        "created_at": YEAR_END,
        **fields,
    }
    for log_id, fields in enumerate(
        [
            {},
            {"run_status": "running", "execution_time_seconds": NAN},
            {"run_status": "RUNNING", "input_lines": 9},
        ],
        start=-3,
    )
]

EDGE_CASE_ROWS = {
    "trend_points": TREND_POINTS,
    "salary_history": SALARY_HISTORY,
    "salary_histograms": SALARY_HISTOGRAMS,
    "repo_snapshots": REPO_SNAPSHOTS,
    "survey_answers": SURVEY_ANSWERS,
    "board_postings": BOARD_POSTINGS,
    "remote_postings": REMOTE_POSTINGS,
    "api_responses": API_RESPONSES,
    "survey_csv_records": SURVEY_CSV_RECORDS,
    "run_logs": RUN_LOGS,
    "cleaning_rules": [
        (10_001, "tech_alias", "js", "never used"),
        (10_002, "salary_country", "France", "XX"),
    ],
}
