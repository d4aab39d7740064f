"""Small edge-case tables with nulls, NaN, infinities, duplicates, hot keys, gaps and unusual strings.

All values, including the deliberately corrupted lines, are synthetic test data.
"""

from __future__ import annotations

import shutil
from collections.abc import Iterable, Iterator, Sequence
from math import inf, nan
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from factorloom.sources.tables import SCHEMAS

ALL_SCHEMAS = SCHEMAS | {
    "embeddings": "vec_id bigint, embedding array<float>",
    "part": "p_partkey bigint, p_name string, p_brand string",
}
TEXTS = [
    None,
    "",
    " ",
    " ?",
    "a",
    "A",
    "a ",
    "\u00e1",
    "a-b",
    "\uff5e",
    "\U0001f600",
    "x" * 60_000,
]
CSV_TEXTS = [
    *TEXTS,
    "a,b",
    '"',
    '""',
    'say "hi"',
    "\\",
    "\\N",
    "\\n",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    "\0",
    "\t",
    "#",
]
CSV_TEXTS += ["null", "NaN", "\ufeffa", "a\u2028b", "\x01"]


def write_table(output_dir: Path, name: str, rows: Iterable[Sequence]) -> None:
    """Write rows to Parquet using the table's schema. Omitted trailing columns are set to null."""
    schema = to_arrow_schema(StructType.fromDDL(ALL_SCHEMAS[name]))
    records = [dict(zip(schema.names, row)) for row in rows]
    Random(0).shuffle(records)
    pq.write_table(
        pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
    )


def _generate_ratings(rng: Random) -> Iterator[tuple]:
    for rating_id in range(-50, 350):
        user_id = rng.choice([None, *[1] * 10, *range(25)])
        book_id = rng.choice([None, 999, *[2] * 15, *range(30)])
        yield rating_id * 7, user_id, book_id, rng.choice([None, 1, 5])


def _generate_books(rng: Random) -> Iterator[tuple]:
    for entry_id, title in enumerate(CSV_TEXTS + CSV_TEXTS[:9]):
        rating = rng.choice([None, nan, inf, 0.0, -0.0, 3.5, 3.5, 0.1 + 0.2, 1e-300])
        yield entry_id, (entry_id * 5) % len(CSV_TEXTS), rng.choice(
            TEXTS[:8]
        ), rating, title


def _generate_saved_factors(rng: Random) -> Iterator[tuple]:
    feature_keys = [(user_id, None, None, None) for user_id in [*range(22), 3, 3, 77]]
    feature_keys += [(None, book_id, None, None) for book_id in [*range(0, 26), 4]]
    feature_keys += [
        (None, None, "a", None),
        (None, None, "a", None),
        (None, None, "", None),
    ]
    feature_keys += [(None, None, None, rating) for rating in (3.5, nan, inf, 0.0)]
    feature_keys += [(5, book_id, "a", 3.5) for book_id in range(8)] + [
        (None, None, "A", 3.5),
        (None,) * 4,
    ]
    for factor_id, feature_key in enumerate(feature_keys):
        factors = rng.choice(
            [[0.0] * 10, [0.5] * 10, *[[rng.gauss(0, 1) for _ in range(10)]] * 3]
        )
        yield factor_id, *feature_key, rng.choice([0.0, rng.gauss(0, 1)]), factors


def _generate_census(rng: Random) -> Iterator[tuple]:
    for person_id in range(120):
        age = rng.choice([None, *range(0, 101, 5)])
        weight = rng.choice([-(2**31), 2**31 - 1, 0, 17])
        texts = [rng.choice([*TEXTS, " Firm", " F"]) for _ in range(7)]
        income = rng.choice([" <=50K", " <=50K", " >50K", ">50K", " >50K.", None])
        yield person_id, age, texts[0], weight, texts[1], 9, *texts[
            2:
        ], None, rng.randrange(4), 40, None, income


def _generate_loans(rng: Random) -> Iterator[tuple]:
    for loan_id in range(90):
        income = rng.choice([None, nan, inf, 0.0, -3.25, 5000.0, 1e22, 1.5e-7])
        credit = rng.choice([None, nan, 0.0, -0.0, 1.0, 2.0])
        status = rng.choice(["Y", "Y", "N", "N", "y", None])
        yield loan_id, rng.randint(1, 12), rng.choice(
            TEXTS
        ), income, credit, rng.choice(CSV_TEXTS), status


def _generate_satisfaction(rng: Random) -> Iterator[tuple]:
    for customer_id in range(40):
        special_values = [
            None,
            7,
            rng.choice([-999999, 2, 5]),
            1 if customer_id == 0 else None,
        ]
        integers = [rng.choice([None, 0, 0, 1, 3, 25, 60]) for _ in range(196)]
        doubles = [
            rng.choice([None, nan, inf, -inf, 0.0, 0.1, rng.uniform(-9, 90_000)])
            for _ in range(168)
        ]
        yield customer_id, *special_values, *integers, 0.1, *doubles, rng.choice(
            [0, 0, 1, None, None, 2]
        )


def _generate_digits(rng: Random) -> Iterator[tuple]:
    valid_images = [
        [rng.choice([0, 0, 0, 127, 128, 255]) for _ in range(784)] for _ in range(12)
    ]
    invalid_images = [
        None,
        [],
        [0] * 783,
        [0] * 785,
        [None] + [0] * 783,
        [256] + [0] * 783,
        [-1, None] + [0] * 782,
    ]
    for image_id, pixels in enumerate(
        [*valid_images, *valid_images[:4], [0] * 784, [255] * 784, *invalid_images]
    ):
        yield image_id, image_id % 4 == 0, pixels, rng.choice(
            [None, -1, 10, *range(10)]
        )


def _generate_agent_steps(rng: Random) -> Iterator[tuple]:
    def make_observation() -> list | None:
        valid = [rng.uniform(-1, 1) for _ in range(4)]
        return rng.choice(
            [
                None,
                valid[:3],
                *([invalid, *valid[1:]] for invalid in (None, nan, inf, -inf)),
                *[valid] * 18,
            ]
        )

    def make_state() -> int | None:
        return rng.choice([None, 500, *[0, 1, 2, 328, 499] * 4])

    for step_id in range(700):
        run_and_game = rng.choice([1, 1, 1, 2]), rng.choice(
            ["pole"] * 5 + ["taxi"] * 3 + ["Pole"]
        )
        episode_no = rng.choice([0, rng.randrange(400)])
        action = rng.choice([None, 7, *[0, 1] * 6, *range(6)])
        reward = rng.choice([None, nan, inf, *[1.0, -1.0, -10.0, 20.0] * 4])
        transition = (
            make_observation(),
            make_state(),
            action,
            reward,
            make_observation(),
            make_state(),
            rng.random() < 0.1,
        )
        yield from [
            (step_id, *run_and_game, episode_no, rng.randrange(60), *transition)
        ] * rng.choice([1, 1, 1, 3])


def _generate_prediction_log(rng: Random) -> Iterator[tuple]:
    for prediction_id in range(900):
        trial = rng.choice([1, 1, 1, 2, 3])
        label = 1 if trial == 3 else rng.choice([None, -1, *[0, 1] * 5])
        score = rng.choice(
            [
                None,
                nan,
                1.5,
                0.0,
                0.3,
                0.5,
                1.0,
                rng.randrange(200) / 199,
                *[rng.random()] * 6,
            ]
        )
        model_and_split = rng.choice(["fm", "FM"]), rng.choice(
            ["train", "valid", "valid", "Valid"]
        )
        row = (
            prediction_id,
            trial,
            *model_and_split,
            rng.randrange(0, 60, 2),
            rng.randrange(3),
            label,
            score,
        )
        yield from [row] * rng.choice([1, 1, 2])


def _generate_file_lines(rng: Random) -> Iterator[tuple]:
    def make_number() -> str:
        return rng.choice(
            [
                f"{rng.uniform(-9, 99):.2f}",
                f"{rng.randrange(99)}.",
                "+2",
                "1.5e1",
                "18",
                "3",
            ]
        )

    def make_ffm_tokens() -> str:
        def make_token() -> str:
            return f"{rng.randrange(7)}:{rng.choice([0, 3, 3, 77, 99999])}:{rng.choice(['0', make_number()])}"

        return " ".join(make_token() for _ in range(rng.randint(1, 9)))

    def make_heart_record() -> str:
        return ",".join(
            [
                *(make_number() for _ in range(7)),
                rng.choice(["fixed", "normal", "", "1"]),
                rng.choice("01"),
            ]
        )

    heart_header = "age,trestbps,chol,thalach,oldpeak,slope,ca,thal,target"
    line_factories = {
        "banknote": lambda: f"{make_number()}, {make_number()} ,{make_number()},4,{rng.choice('01')}",
        "census": lambda: f"{rng.randrange(200)}, Firm,,{rng.choice(TEXTS[1:])}, 3 ,new,a,,A, F,1,2,3, ?, >50K",
        "heart": make_heart_record,
        "fuel": lambda: "  ".join(
            [
                *(make_number() for _ in range(6)),
                rng.choice("7777?"),
                rng.choice("1234"),
                "\ta b",
            ]
        ),
        "ffm_train": lambda: f"{rng.choice('01')} {make_ffm_tokens()}",
        "ffm_test": lambda: f" {rng.choice('01')}  {make_ffm_tokens()} ",
        "matrix": lambda: f"{rng.randrange(7)}  {rng.randrange(6)} {make_number()}",
    }
    leading_lines_by_kind = {
        "heart": [
            [heart_header],
            ["ca,age,trestbps,chol,thalach,oldpeak,slope,target,thal"],
            [heart_header + ",age"],
            ["age,id"],
        ],
        "matrix": [
            ["%%MatrixMarket", " ", "5 4 3", "5 4 3"],
            ["5 4"],
            [" 6 6 0 ", "% note"],
        ],
        "ffm_test": [["1" + " 1:3:1" * 600]],
    }
    corruption_templates = [
        "",
        " ",
        "{},",
        "{}\n",
        "\t{}",
        "\u0663{}",
        "1e100{}",
        "{} x",
        "NaN{}",
        ".{}",
    ]
    line_id = 0
    for kind, make_line in line_factories.items():
        for file_no, leading_lines in enumerate(
            leading_lines_by_kind.get(kind, [[], []])
        ):
            for text in [
                *leading_lines,
                *(make_line() for _ in range(25)),
                *(template.format(make_line()) for template in corruption_templates),
            ]:
                line_id += 1
                yield line_id, kind, f"file{file_no}", text


def _generate_embeddings(rng: Random) -> Iterator[tuple]:
    edge_cases = {
        3: None,
        4: [1.0] * 63,
        5: [nan] * 64,
        6: [None] * 64,
        9: [0.0] * 64,
        10: [1.0] * 64,
        11: [2.0] * 64,
    }
    return (
        (vec_id, edge_cases.get(vec_id, [rng.gauss(0, 1) for _ in range(64)]))
        for vec_id in range(25)
    )


def _generate_part(rng: Random) -> Iterator[tuple]:
    return ((key, rng.choice(TEXTS), rng.choice(TEXTS)) for key in range(1, 20))


_BUILDERS = {
    "ratings": _generate_ratings,
    "books": _generate_books,
    "saved_factors": _generate_saved_factors,
    "census": _generate_census,
    "loans": _generate_loans,
    "satisfaction": _generate_satisfaction,
    "digits": _generate_digits,
    "agent_steps": _generate_agent_steps,
    "prediction_log": _generate_prediction_log,
    "file_lines": _generate_file_lines,
    "embeddings": _generate_embeddings,
    "part": _generate_part,
}


def write_edge_case_tables(
    output_dir: Path, models_from: str, max_rows: int | None = None
) -> str:
    """Write all tables with at most `max_rows` rows each, and copy the saved weights and trees alongside them."""
    for name, generate_rows in _BUILDERS.items():
        write_table(output_dir, name, list(generate_rows(Random(name)))[:max_rows])
    for name in ("saved_weights", "saved_trees"):
        shutil.copyfile(f"{models_from}/{name}.parquet", output_dir / f"{name}.parquet")
    return str(output_dir)
