"""Small edge-case tables and plain Python reference implementations for several operators."""

import pyarrow as pa
import pyarrow.parquet as pq

# Column names the operators use internally. Every table here includes them to test for collisions.
CONFLICTING_COLUMNS = """
    a b count node row score accepted strength ids leaf position rows entry shard slot group size
    tokens partition rank key component_id fingerprint trained word gram bits language level number
    lang_pred aside host path rule verdict best suffix length table copies kept n_links digest_a
""".split() + ["dotted.name"]

LONG_TEXT = " ".join(f"Word{number * number % 1009}" for number in range(30_000))

EDGE_CASE_ROWS = [
    (1, "The quick brown fox jumps over the lazy dog."),
    (2, None),
    (3, ""),
    (4, " \t\r\n\x0b\x0c "),
    (5, "one"),
    (6, "Two\tWORDS"),
    (7, "1234 ... !!!"),
    (8, "ÉÀ straße 漢字 😀 no break\x00nul \x1c\x85"),
    (9, LONG_TEXT),
    (10, "x" * 40_000),
    (11, "the  QUICK brown fox jumps\nover the lazy dog. "),
    (12, "said twice, as a row"),
    (12, "said twice, as a row"),
    (None, "a text without an id"),
    (-(2**63), "before <|endoftext|> after"),
]


def make_df_with_extra_columns(spark, **columns: pa.Array):
    num_rows = len(next(iter(columns.values())))
    extra_columns = {
        name: pa.array(["clash"] * num_rows, pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)


def documents(spark, rows):
    """Build a documents DataFrame from ``(doc_id, text[, lang])`` tuples."""
    return make_df_with_extra_columns(
        spark,
        doc_id=pa.array([row[0] for row in rows], pa.int64()),
        text=pa.array([row[1] for row in rows], pa.string()),
        lang=pa.array([(*row, None)[2] for row in rows], pa.string()),
    )


def make_embeddings(spark, rows):
    """Build an embeddings DataFrame from ``(vec_id, embedding[, label])`` tuples."""
    return make_df_with_extra_columns(
        spark,
        vec_id=pa.array([row[0] for row in rows], pa.int64()),
        embedding=pa.array([row[1] for row in rows], pa.list_(pa.float32())),
        label=pa.array([(*row, 0)[2] for row in rows], pa.int32()),
    )


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def find_connected_components(num_nodes: int, has_edge) -> list[set[int]]:
    """Return the connected component of each node, using a brute-force pairwise check."""
    components = [{node} for node in range(num_nodes)]
    for i in range(num_nodes):
        for j in range(i):
            if components[i] is not components[j] and has_edge(i, j):
                merged = components[i] | components[j]
                for member in merged:
                    components[member] = merged
    return components
