import random
import string
from unittest import mock

from skilltide.board.locations import match_unknown_locations, with_inferred_country
from skilltide.board.queries import board_location_fuzzy_match
from skilltide.board.silver import with_country
from skilltide.session import checkpoint
from tests.support import (
    make_dataframe,
    read_rows,
    collect_sorted_tuples,
    run_reference_sql,
)


def match_country_codes(spark, rules, locations):
    postings_df = with_country(
        make_dataframe(
            spark, "job_location string", [(location,) for location in locations]
        ),
        rules,
    )
    return dict(
        collect_sorted_tuples(
            match_unknown_locations(postings_df, rules), "job_location", "country_code"
        )
    )


def test_fuzzy_match_resolves_locations_without_false_positives(spark, rules):
    # The misspellings are synthetic test data.
    expected = {
        "Köln, Deutschland": "DE",
        "OSTERREICH": "AT",
        "novi sad, SERBIA": "RS",
        "Hybrid - Germnay (2 days)": "DE",
        "Untied Kingdom": "GB",
        "Greater Barcelona Area": "ES",
        "Paris, Texas": "US",
        "Perth, New South Wales": "AU",
        "iceland": "IS",
        "Ghent": "BE",
        "Lviv": "UA",
        "Maribro": "SI",
        "Spian": "ES",
        "Itlay": "IT",
        "Pariss": "FR",
        "Barcelona, hybrid,": "ES",
        "Sant Joan de les Abadesses del Nord": "ES",
        "Inland Empire": "unknown",
        "Dublin, Ohio": "unknown",
        "Holland, MI": "unknown",
        "Home": "unknown",
        "Ixeland": "unknown",
        "Newtown": "unknown",
        "Spine": "unknown",
        "Remote": "unknown",
        "工具 🚀": "unknown",
        "": "unknown",
        "x" * 5000 + " Sweeden": "SE",
    }
    known_locations = [
        "Ghent, Belgium",
        "Lviv, Ukraine",
        "Maribor, Slovenia",
        "Remote, Germany",
    ]
    known_locations += [
        "Newtown, Ireland",
        "Newtown, Canada",
        "Sant Joan de les Abadesses del Nord, Spain",
    ]
    assert match_country_codes(spark, rules, [*expected, *known_locations]) == expected


def test_random_typos_match_with_high_recall_and_no_false_positives(spark, rules):
    rng, expected = random.Random(10), {}
    for name, code in rules["board_country"].items():
        for _ in range(20 if len(name) >= 6 else 0):
            index = rng.randrange(len(name) - 1)
            letter = rng.choice(string.ascii_lowercase)
            replacement = rng.choice(
                [
                    name[index + 1],
                    letter + name[index + 1],
                    name[index + 1] + name[index],
                ]
            )
            expected[f"Somewhere, {name[:index]}{replacement}{name[index + 2 :]}"] = (
                code
            )
    # A single substitution turns Ireland into Iceland, which is a valid country name.
    expected["Somewhere, iceland"] = "IS"
    actual = match_country_codes(spark, rules, expected)
    assert all(
        code in (expected[location], "unknown") for location, code in actual.items()
    )
    assert (
        sum(code != "unknown" for code in actual.values()) >= 0.97 * len(actual) > 300
    )


def test_fuzzy_match_counts_all_postings_with_unknown_country(spark, medium_dir):
    result = collect_sorted_tuples(
        board_location_fuzzy_match(spark, medium_dir), "job_location", "job_count"
    )
    postings = run_reference_sql(medium_dir, "board_silver_load").to_pylist()
    unknown_locations = [
        posting["job_location"]
        for posting in postings
        if posting["country_code"] == "unknown"
    ]
    assert result == [
        (location, unknown_locations.count(location))
        for location in sorted(set(unknown_locations))
    ]


def test_gazetteer_resolves_misspelled_cities(spark, rules, small_dir):
    rng = random.Random(2)
    places = read_rows(small_dir, "place_names")
    regions = {
        place["country_code"]: place["place_name"]
        for place in places
        if place["place_kind"] == "region"
    }
    postings = [(None, "unknown"), ("Remote", "unknown"), ("Remote", "unknown")]
    # The misspellings are synthetic test data.
    for city in rng.sample(
        [place for place in places if place["place_kind"] == "city"], 200
    ):
        name, code, drop_index = (
            city["place_name"],
            city["country_code"],
            rng.randrange(1, len(city["place_name"])),
        )
        postings.append(
            (
                f"{name[:drop_index]}{name[drop_index + 1 :]}{rng.choice(['', ', ' + regions[code]])}",
                code,
            )
        )
    postings_df = make_dataframe(spark, "job_location string, truth string", postings)
    results = collect_sorted_tuples(
        with_inferred_country(
            postings_df, rules, make_dataframe(spark, "place_names", places)
        ),
        "truth",
        "country_code",
    )
    assert len(results) == len(postings)
    assert sum(expected == code for expected, code in results) >= 0.9 * len(results)
    assert sum(
        code not in (expected, "unknown") for expected, code in results
    ) <= 0.02 * len(results)


def test_long_names_tolerate_two_or_three_typos(spark, rules):
    name = "bundesrepublik deutschland"
    # The misspellings are synthetic test data.
    expected = {
        "Deutpschand": ("DE", 2),
        "Berlin, Duetschalnd": ("DE", 2),
        "Bundesrepublik Deeutgchland": ("DE", 2),
        "Bnudesrepublik Duetschalnd": ("DE", 3),
        "Bundes republik Deu tsch land": ("DE", 3),
        "Bndesrepublik Dxxtschlxnd": ("unknown", None),
        "Swxdxn": ("unknown", None),
    }
    for i in range(12):
        expected[f"{name[:i]}{name[i + 1]}{name[i]}{name[i + 2 : 14]} Dutschlaxd"] = (
            "DE",
            3,
        )
    gazetteer_df = make_dataframe(
        spark,
        "place_name string, country_code string, place_kind string",
        [(name, "DE", "country")],
    )
    postings_df = make_dataframe(
        spark, "job_location string", [(location,) for location in expected]
    )
    results = with_inferred_country(postings_df, rules, gazetteer_df).collect()
    assert {
        row.job_location: (row.country_code, row.typos) for row in results
    } == expected


def test_learned_misspellings_of_common_name_do_not_cause_join_fanout(spark, rules):
    # The city and its misspellings are synthetic test data.
    known_locations = [
        f"Velmora{letter}stad, Sweden" for letter in ["", *string.ascii_lowercase]
    ]
    unknown_locations = [f"{postcode} Velmorastad" for postcode in range(300)]
    postings_df = make_dataframe(
        spark,
        "job_location string",
        [(location,) for location in known_locations + unknown_locations],
    )
    row_counts = []

    def checkpoint_and_count(df):
        checkpointed_df = checkpoint(df)
        row_counts.append(checkpointed_df.count())
        return checkpointed_df

    with mock.patch("skilltide.board.locations.checkpoint", checkpoint_and_count):
        matched_df = with_inferred_country(postings_df, rules).filter(
            "job_location NOT LIKE '%Sweden'"
        )
    assert collect_sorted_tuples(
        matched_df, "country_code", "matched_name", "typos"
    ) == [("SE", "velmorastad", 0)] * len(unknown_locations)
    assert max(row_counts) <= 2 * len(known_locations + unknown_locations)
