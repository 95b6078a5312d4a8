"""Where each word stands in a document, worked out inside the document's own row."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from topictree.operators.features import flat


def postings(words: Column | str, left_out: Iterable[str] = ()) -> Column:
    """An array of ``(term, positions)`` with every distinct word of a document.

    Positions count from 0 and ascend.  Words in ``left_out`` take a place but are not listed.
    """
    left_out = sorted(set(left_out))

    @F.arrow_udf("array<struct<term: string, positions: array<bigint>>>")
    def listed(documents: pa.Array) -> pa.Array:
        row, terms = flat(documents)
        starts = np.searchsorted(row, np.arange(len(documents)))
        position = np.arange(len(row)) - starts[row]
        kept = ~pc.is_in(terms, value_set=pa.array(left_out, terms.type)).to_numpy(zero_copy_only=False)
        coded = terms.dictionary_encode()
        code = coded.indices.to_numpy(zero_copy_only=False)
        # A number for each word of each document; a stable sort leaves its positions in order.
        key = (row * (len(coded.dictionary) + 1) + code)[kept]
        order = np.argsort(key, kind="stable")
        first = np.flatnonzero(np.diff(key[order], prepend=-1))
        ends = pa.array(np.append(first, len(order)), pa.int32())
        places = pa.ListArray.from_arrays(ends, pa.array(position[kept][order], pa.int64()))
        found = pa.StructArray.from_arrays(
            [coded.dictionary.take(pa.array(code[kept][order][first])), places], ["term", "positions"]
        )
        per_row = np.searchsorted(row[kept][order][first], np.arange(len(documents) + 1))
        return pa.ListArray.from_arrays(pa.array(per_row, pa.int32()), found)

    return listed(words)
