"""Record reshaping: map to named records, project by name or position,
session views and user-supplied record functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import re
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udtf
from pyspark.sql.types import StructType


# Functions of this module run inside Python tasks; ship them by value so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A word is a run of ASCII letters, digits and underscore.
_WORD = re.compile(r"[A-Za-z0-9_]+")


def map_record(df: DataFrame, first: str, second: str) -> DataFrame:
    """Map a positional pair to the named record (id, data), one row per row."""
    return df.select(F.col(first).alias("id"), F.col(second).alias("data"))


def project_by_name(df: DataFrame, names: Sequence[str] = ("id", "data")) -> DataFrame:
    """Pick fields by name; a missing name is an analysis error, never a guess."""
    return df.select(*[F.col(f"`{n}`") for n in names])


def project_by_position(df: DataFrame, names: Sequence[str] = ("id", "data")) -> DataFrame:
    """Name fields left to right, ignoring their incoming names.

    A name list whose length differs from the number of fields is an error.
    """
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names given for {len(df.columns)} fields")
    return df.toDF(*names)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a batch or streaming DataFrame under a session view name.

    Registering a name already in use is an error; the view stores nothing.
    Returns ``SELECT * FROM name`` through SQL.
    """
    df.createTempView(name)
    return df.sparkSession.sql(f"SELECT * FROM `{name}`")


def map_records(
    df: DataFrame,
    fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply a user record function to Arrow batches of rows.

    ``fn`` maps a batch of input records to a batch of the same length with the
    output schema's columns. Values reach it as they are: nulls stay nulls and
    64-bit integers keep every digit.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = fn(batch)
            if out.num_rows != batch.num_rows:
                raise ValueError("a one-to-one record function changed the row count")
            yield out

    return df.mapInArrow(run, schema)


def named_record(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Build the named record (id, data) from the first two fields of each row."""
    return pa.RecordBatch.from_arrays(batch.columns[:2], names=["id", "data"])


def flat_map_lines(df: DataFrame, table_function: type, return_type: str) -> DataFrame:
    """Apply a user table function (zero or more rows per input row) to a whole table.

    The function's ``eval`` gets the rows as Arrow batches and yields Arrow
    tables, so Python is called once per batch, not once per row.
    """
    return arrow_udtf(table_function, returnType=return_type)(df.asTable())


class LineTokens:
    """A user table function: the lower-cased word tokens of every line with
    their 0-based positions; a null line gives none.

    Python's ``str.lower`` applies the full Unicode mapping (U+0130 becomes
    i + U+0307, the Kelvin sign k), and words are runs of ASCII letters,
    digits and underscore, as in the column-expression tokenizer.
    """

    def eval(self, batch: pa.RecordBatch) -> Iterator[pa.Table]:
        found = [_WORD.findall(v.lower()) if v is not None else [] for v in batch.column("value").to_pylist()]
        counts = [len(words) for words in found]
        yield pa.table({
            "line_id": batch.column("line_id").take(pa.array(np.repeat(np.arange(len(found)), counts))),
            "pos": pa.array([i for n in counts for i in range(n)], pa.int32()),
            "word": pa.array([word for words in found for word in words], pa.string()),
        })


LINE_TOKENS_SCHEMA = "line_id bigint, pos int, word string"
