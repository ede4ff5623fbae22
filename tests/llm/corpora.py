"""Small test corpora. All text is synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tallyloom.runtime.small import create_local_df
from tallyloom.sources.tables import table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
SYLLABLES = [
    "an",
    "ber",
    "co",
    "da",
    "el",
    "fi",
    "gu",
    "ho",
    "in",
    "ké",
    "lo",
    "mu",
    "ne",
    "or",
    "pa",
    "ßi",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "one",
    "  Leading and trailing  \n",
    "it's  they'LL 'tis we've\r\n\r\n12345 3.14 x² Ⅷ",
    "no\xa0break \xa0 wide\u3000 space  \x85 next \x1c\x1f ▁ ▁mark",
    "ÉCOLE école école \u0301 ΟΔΟΣ İstanbul ǅ ß",
    "日本語のテキスト 한국어 🙂👩\u200d👩\u200d👧 \ufeff\ufffd \U0010ffff",
    "nul\0 nul\0\0 nul <|endoftext|>a<|startoftext|> <s> </s>",
    "#*$%&|<> a#b\nsame line\n\n \nsame line\nsame line \n \nsame line",
    "a" * 3000 + " " + "=" * 700 + " " * 300 + "0" * 129,
]

# Column names that collide with operators' intermediate or output columns, or that need quoting.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "Fields",
    "block",
    "size",
    "cell",
    "place",
    "spans",
    "group",
    "cutoffs",
    "chosen",
    "rows",
]
CONFLICTING_COLUMNS += [
    "id",
    "version",
    "plan",
    "draw",
    "label",
    "n",
    "_salt",
    "_digest",
    "_uses",
    "a.b",
    "odd name",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def generate_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_word(text, index, word):
    words = text.split(" ")
    words[index] = word
    return " ".join(words)


def make_edge_case_rows(*texts):
    """Build ``(id, text)`` rows with nulls, a very long text, a duplicate row, a duplicate ID and 64-bit IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text("long", 30_000), *texts], 1))
    duplicate = (2**40, generate_text("twice", 50))
    return [
        *rows,
        duplicate,
        duplicate,
        (-7, generate_text("first", 40)),
        (-7, generate_text("second", 45)),
        (None, generate_text("nameless", 60)),
    ]


def create_documents_df(spark, rows):
    full_rows = [
        (doc_id, text, *(metadata or ("en", "web")), len(text or ""))
        for doc_id, text, *metadata in rows
    ]
    return create_local_df(spark, full_rows, DOCUMENTS_SCHEMA).repartition(2)


def with_conflicting_columns(df, *extra_cols):
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in [*CONFLICTING_COLUMNS, *extra_cols]),
    )


def assert_conflicting_columns_preserved(rows):
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def assert_same_rows(actual_rows, expected_rows):
    actual = Counter(map(tuple, actual_rows))
    expected = Counter(map(tuple, expected_rows))
    assert (
        actual == expected
    ), f"extra: {actual - expected!s:.600}, missing: {expected - actual!s:.600}"


def save(data_dir, **tables):
    for name, df in tables.items():
        df.write.parquet(table_path(data_dir, name))
    return str(data_dir)
