"""Tests for entity resolution of firms by name and address. All firms are fictional."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import pytest

from martwright.operators.tiles import join_tiled, pair_rows_by_key
from tests.comparing import assert_same_rows, collect_rows
from tests.tables import make_df

# Records for each firm, as (name, address, city[, country]).
FIRMS = {
    "spelling": [
        ("Café Paws", "12 Élan Road", "Lima"),
        (" CAFE\N{NO-BREAK SPACE}PAWS", "12, elan road", "LIMA"),
    ],
    "slips": [
        ("Whisker World", "7 Harbour Street", "Lima", "PE"),
        ("Wisker World Ltd", "Harbor St 7", "Lima", "PE"),
    ],
    "moved often": [
        ("Aqua Corner", f"{number} Station Avenue", "Oslo") for number in range(90, 95)
    ],
    "country unknown": [
        ("Purr Point", "7 Quay Street", "Riga", "LV"),
        ("Purr Point Ltd", "7 Quay St", "Riga"),
    ],
    **{
        f"sharing a building: {name}": [(name, "2 Arcade", "Oslo")]
        for name in ("Dogtown", "Fish Heaven")
    },
    "town unknown": [("Зоомир", "5 Садовая", None), ("зоомир", "5 садовая", "Riga")],
    "namesake elsewhere": [("Whisker World", "44 Canal Road", "Oslo")],
    "namesake abroad": [("Whisker World", "9 Mill Road", "Lima", "Ohio")],
    "half the name": [("Whisker Corner", "61 Market Road", "Lima")],
    "next door": [("Bird Palace", "8 Harbour Street", "Lima")],
    "short name": [("Pets", "1 Hill Road", "Bern")],
    "other short name": [("Vets", "2 Lake Road", "Bern")],
    "blank": [(None, None, None)],
    "also blank": [("", " ", "Bern")],
    "endless": [("ab" * 50_000, None, "Bern")],
    **{
        f"in a mall: {name}": [(name, "1 Plaza", "Bern")]
        for name in ("Barkery", "Meow", "Hay Day", "Scales")
    },
}


def make_noisy_listings(num_firms: int) -> list[tuple]:
    """Generate three listings per firm, with typos and missing values.

    Some firms share an address, and some share a name across cities.
    """
    rng = random.Random(num_firms)

    def make_word() -> str:
        return "".join(
            rng.choice("bdfgklmnprstvz") + rng.choice("aeiou") for _ in range(4)
        )

    def add_noise(text: str, null_rate: float) -> str | None:
        index = rng.randrange(len(text))
        misspelled = (
            text[:index] + rng.choice(["", "x", text[index] * 2]) + text[index + 1 :]
        )
        reordered = " ".join(reversed(text.split()))
        return (
            None
            if rng.random() < null_rate
            else rng.choices([text, misspelled, reordered], [6, 3, 1])[0]
        )

    cities = [make_word() for _ in range(12)]
    chains = [make_word() for _ in range(num_firms // 100)]
    listings = []
    for firm_id in range(num_firms):
        name = f"{chains[firm_id // 8] if firm_id < 8 * len(chains) else make_word()} {rng.choice(['Pets', 'Paws', 'Trading'])}"
        address = (
            "1 Central Plaza"
            if firm_id % 7 == 0
            else f"{rng.randint(1, 400)} {make_word()} {rng.choice(['Row', 'Way'])}"
        )
        city = cities[firm_id % len(cities)]
        listings += [
            (
                firm_id,
                add_noise(name, 0),
                add_noise(address, 0.05),
                add_noise(city, 0.1),
                None,
            )
            for _ in range(3)
        ]
    return listings


def count_pairs_within_groups(group_ids: Iterable) -> int:
    return sum(size * (size - 1) // 2 for size in Counter(group_ids).values())


def make_similar_listings() -> list[tuple]:
    """Generate listings from a small pool of words, addresses and cities, with up to two typos per field."""
    rng = random.Random(1)
    words = [
        "".join(rng.choices("abdeiklmnorstu", k=rng.randint(3, 12))) for _ in range(40)
    ]

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(3)):
            index = rng.randrange(len(text))
            text = (
                text[:index]
                + rng.choice(["", "x", " ", text[index] * 2])
                + text[index + 1 :]
            )
        return text

    def make_listing() -> tuple:
        name_tokens = rng.sample(words, rng.randrange(3)) + rng.sample(
            ["pets", "corner", "supplies"], rng.randint(1, 2)
        )
        address = f"{rng.choice(['', 1, 2, 3])} {rng.choice(words[:4])} Road"
        city = add_typos(rng.choice(["Bergen", "Lisbon", "Tallinn"]))
        return (
            add_typos(" ".join(name_tokens)),
            rng.choice([address, add_typos(address), None]),
            rng.choice([city, city, None]),
            None,
        )

    return [make_listing() for _ in range(300)]


def test_tiled_join_matches_plain_join(spark_at_scale):
    left_df, right_df = (
        spark_at_scale.range(40).selectExpr("greatest(id, 30) AS key", f"id AS {alias}")
        for alias in "ab"
    )
    assert_same_rows(
        collect_rows(join_tiled(left_df, right_df, "key", tile_rows=7)),
        collect_rows(left_df.join(right_df, "key")),
    )


@pytest.mark.parametrize("batch_rows", [5, 10_000])
def test_pairs_rows_by_key_across_tiles_and_batches(spark, batch_rows):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    rng = random.Random(5)
    rows = [
        (rng.choice([40, rng.randrange(80)]), rng.randrange(100)) for _ in range(200)
    ]
    pairs_df = pair_rows_by_key(
        make_df(session, rows, "key bigint, value int"), "key", tile_rows=3
    )
    expected = {
        (a, b) for key, a in rows for other_key, b in rows if key == other_key and a < b
    }
    assert set(collect_rows(pairs_df.select("a.value", "b.value"))) == expected
