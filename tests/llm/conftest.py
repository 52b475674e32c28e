from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

# These texts, including the credentials, are synthetic test data.
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \t\n",
        "1 2 3",
        "Two words",
        "two\x0bWORDS",
        "two words",
        "Two words",
    ),
    "😀 CC-BY-SA; cc\nby. All rights, reserved! écc by cc bye GENERAL_PUBLIC_LICENSE",
    "é😀 Api_Key': 'abcdefgh token=short AKIAAAAAAAAAAAAA " + "0f" * 20,
    "very long " * 3000,
]


@pytest.fixture(scope="session")
def corpus_dir(samples, tmp_path_factory) -> str:
    """Return the path to a copy of the smallest sample corpus, extended with edge-case documents."""
    folder = tmp_path_factory.mktemp("corpus")
    for name in ("documents", "pages", "embeddings"):
        table = pq.read_table(samples / "sf0.001" / f"{name}.parquet")
        if name == "documents":
            edge_case_docs = [
                {"doc_id": -1 - i, "text": text}
                for i, text in enumerate(EDGE_CASE_TEXTS)
            ]
            table = pa.concat_tables(
                [table, pa.Table.from_pylist(edge_case_docs, table.schema)]
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
