"""Count element and attribute paths in XML documents with an unknown schema.

``from_xml`` needs a schema, so this is the one place where XML is parsed in Python.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

_PATH_COUNTS_SCHEMA = pa.schema(
    {"lake": pa.string(), "n_copies": pa.int64(), "path": pa.string(), "n": pa.int64()}
)


def path_counts(documents: DataFrame) -> DataFrame:
    """Return ``lake``, ``n_copies`` and the count ``n`` per well-formed document and ``path``."""
    xml_df = documents.select("lake", "n_copies", "xml_content")
    return xml_df.mapInArrow(
        _count_paths_in_batches, "lake string, n_copies bigint, path string, n bigint"
    )


def _count_paths_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        metadata_rows = batch.select(["lake", "n_copies"]).to_pylist()
        rows = [
            {**metadata, "path": path, "n": n}
            for metadata, xml_text in zip(metadata_rows, batch["xml_content"])
            for path, n in _count_element_paths(xml_text.as_py()).items()
        ]
        yield pa.RecordBatch.from_pylist(rows, _PATH_COUNTS_SCHEMA)


def _count_element_paths(xml_text: str) -> Counter[str]:
    path_stack = [""]
    signature_counts: Counter[tuple[str, ...]] = Counter()

    def handle_start_element(name: str, attributes: dict[str, str]) -> None:
        path_stack.append(f"{path_stack[-1]}/{name}")
        signature_counts[(path_stack[-1], *attributes)] += 1

    def reject_doctype(*_: object) -> None:
        raise expat.ExpatError("a DOCTYPE is not allowed")

    parser = expat.ParserCreate()
    parser.StartElementHandler = handle_start_element
    parser.EndElementHandler = lambda _: path_stack.pop()
    parser.StartDoctypeDeclHandler = reject_doctype
    try:
        parser.Parse(xml_text, True)
    except expat.ExpatError:
        return Counter()

    counts: Counter[str] = Counter()
    for (path, *attributes), n in signature_counts.items():
        counts[path] += n
        for name in attributes:
            if name.partition(":")[0] != "xmlns":
                counts[f"{path}/@{name}"] += n
    return counts


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
