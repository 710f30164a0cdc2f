"""Fill-in-the-middle: rearrange a text so that a model learns to write the part between two others.

Both cuts are given as numbers of units, lines by default.  An indexable skip list over the units finds
the characters they stand for: every link of an express lane carries how many units and how many code
points it skips, so that a search goes down the lanes and adds up widths until it stands on the cut.
"""

from __future__ import annotations

import hashlib
import re
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equitylens.functions.shipping import ship_by_value

ship_by_value(sys.modules[__name__])

LINES = r"[^\n]*\n|[^\n]+"
#: What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
FORMS = "n long, form string, prefix_chars long, middle_chars long, output string"


class SkipList:
    """Finds the code point at which a unit begins, by the units' lengths in order.

    Lane 0 links each unit to the next; a link of a higher lane skips ``STEP`` links of the lane below.
    """

    STEP = 8

    def __init__(self, lengths: list[int]):
        self.lanes = [[(1, points) for points in lengths]]
        while len(self.lanes[-1]) > self.STEP:
            below = self.lanes[-1]
            skipped = (below[k:k + self.STEP] for k in range(0, len(below), self.STEP))
            self.lanes.append([(sum(u for u, _ in links), sum(p for _, p in links)) for links in skipped])

    def find(self, units: int) -> int:
        """The code points before unit number ``units``; the number of all units gives the text's length."""
        passed = points = link = 0
        for lane in reversed(self.lanes):
            link *= self.STEP
            while link < len(lane) and passed + lane[link][0] <= units:
                passed, points, link = passed + lane[link][0], points + lane[link][1], link + 1
        return points


def rearranger(seed: str, unit: str, marks: tuple[str, str, str], percent: int, percent_suffix_first: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rearrange texts; what happens to one depends on its key and the seed alone."""
    units, before_prefix, before_suffix, before_middle = re.compile(unit), *marks

    def row(key: str, text: str) -> tuple:
        lengths = [len(u) for u in units.findall(text)]
        drawn = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
        one, other, whether, which = (int(drawn[k:k + 8], 16) for k in range(0, 32, 8))
        if not text or any(mark in text for mark in marks) or whether % 100 >= percent:
            return len(lengths), "plain", None, None, text
        places = SkipList(lengths)
        start, end = sorted((places.find(one % (len(lengths) + 1)), places.find(other % (len(lengths) + 1))))
        prefix, middle, suffix = text[:start], text[start:end], text[end:]
        if which % 100 < percent_suffix_first:
            return len(lengths), "spm", start, end - start, "".join((before_suffix, suffix, before_prefix, prefix, before_middle, middle))
        return len(lengths), "psm", start, end - start, "".join((before_prefix, prefix, before_suffix, suffix, before_middle, middle))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row(key or "", text or "") for key, text in zip(batch["key"].to_pylist(), batch["text"].to_pylist())]
            made = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()))]
            if rows:
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *made], names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return run


def fill_in_middle(docs: DataFrame, seed: str = "7", unit: str = LINES, marks: tuple[str, str, str] = MARKS, percent: int = 100, percent_suffix_first: int = 50) -> DataFrame:
    """Cut texts in three between units and put the middle last.

    Takes doc_id and text; other columns are ignored.  Returns one row for each row given: doc_id, n (units
    of the text), form, prefix_chars and middle_chars (code points) and output.  Form ``psm`` has prefix,
    suffix and middle, ``spm`` suffix, prefix and middle, each behind its mark.  ``percent`` of the texts are
    rearranged, of these ``percent_suffix_first`` as spm.  Empty texts, a null one included, and texts that
    hold a mark stay ``plain``, as they are.  Rows with one doc_id are cut after the same draw, a
    missing doc_id draws like an empty one.  ``unit`` is a pattern whose matches must cover a text.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("doc_id").cast("string").alias("key"), "text")
    return rows.mapInArrow(rearranger(seed, unit, marks, percent, percent_suffix_first), f"doc_id {kind}, {FORMS}")


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text from which ``fill_in_middle`` made an output: its three parts, back in order."""
    parts = F.split(output, "|".join(re.sub(r"(\W)", r"\\\1", mark) for mark in marks))
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)


def infilling_report(spark: SparkSession, base: str) -> DataFrame:
    """All documents rearranged by lines, with digests of the outputs and of the texts restored from them."""
    made = fill_in_middle(spark.read.parquet(f"{base}/documents.parquet"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
