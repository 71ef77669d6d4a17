"""Small test corpora. All text in them is synthetic."""

import random
import re
import string

import pyarrow.parquet as pq

from lowtide.runtime.sizing import create_small_dataframe

SCHEMA = "doc_id bigint, text string, source string"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi ne su ta ri vo é ßa".split()

# Output and intermediate column names used by the operators that could collide with input columns.
CLASHING_COLUMNS = "id key row group position size kept score digest component lines start end label held_out threshold c0 n".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(_LOWER))


def generate_text(seed, n_words: int, line_words: int = 0) -> str:
    """Generate synthetic text with ``line_words`` words per line, or on a single line by default."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]
    lines = [
        words[start : start + (line_words or n_words)]
        for start in range(0, n_words, line_words or n_words)
    ]
    return "\n".join(" ".join(line) + "." for line in lines)


def replace_random_words(text: str, seed, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One",
    "one two three four",
    "a\x00b c\xa0d e f \x1c\x85",
    "ÉCOLE école ΟΔΟΣ İstanbul 日本語 🙂🙂 é",
    "same\nsame\nsame\n\nsame \nsame\r\n",
    "x" * 50_000,
    "spam " * 3_000,
    generate_text("long", 30_000, line_words=60),
    generate_text("twin", 120, line_words=12),
    generate_text("twin", 120, line_words=12),
]
EDGE_CASE_ROWS = [
    (i - 3, text, [None, "a", "b"][i % 3]) for i, text in enumerate(EDGE_CASE_TEXTS)
]


def table(spark, rows, schema: str = SCHEMA):
    """Create a three-partition DataFrame with ``CLASHING_COLUMNS`` added. An omitted source defaults to "web"."""
    rows = [(*row, "web") if len(row) == 2 else row for row in rows]
    extra_columns = [f"'extra' AS {name}" for name in CLASHING_COLUMNS]
    return (
        create_small_dataframe(spark, rows, schema)
        .repartition(3)
        .selectExpr("*", *extra_columns)
    )


def load_sample_rows(
    data_dir: str, name: str = "documents", columns=("doc_id", "text", "source")
) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def collect_by_id(df, *columns) -> dict:
    """Collect ``columns`` into a dict keyed by the first column of ``df``, as tuples or, for one column, scalars."""
    rows = df.collect()
    by_id = {
        row[0]: (
            tuple(row[column] for column in columns)
            if len(columns) > 1
            else row[columns[0]]
        )
        for row in rows
    }
    assert len(by_id) == len(rows)
    return by_id


def shingles(text: str | None) -> set:
    words = split_lowercase_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def find_connected_components(nodes, edges) -> dict:
    """Find connected components by propagating the minimum node id along edges until convergence."""
    component_ids = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if component_ids[a] != component_ids[b]:
                component_ids[a] = component_ids[b] = min(
                    component_ids[a], component_ids[b]
                )
                changed = True
    return component_ids


def find_similarity_components(texts: dict) -> dict:
    """Find connected components of similar texts by brute-force pairwise comparison."""
    shingle_sets = {key: shingles(text) for key, text in texts.items()}
    edges = [
        (a, b)
        for a, shingles_a in shingle_sets.items()
        for b, shingles_b in shingle_sets.items()
        if a < b
        and shingles_a
        and 7 * len(shingles_a & shingles_b) >= 3 * (len(shingles_a) + len(shingles_b))
    ]
    return find_connected_components(shingle_sets, edges)
