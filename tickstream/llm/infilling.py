r"""Fill-in-the-middle training texts: a document is cut in three and its middle moved to the end.

Texts are cut between units, by default lines.  One regular expression counts the
units of a text.  A second one, written for the row from the two cuts, takes the
first ``a`` units, the next ``b - a`` and the rest in a single match.  Its counted
groups are possessive, so matching never goes back and needs no stack, however
many units there are.

``plain`` texts stay as they are.  ``psm`` texts read prefix, suffix, middle and
``spm`` texts suffix, prefix, middle, each part after its mark.  The cuts and the
form depend on the document's id and the seed alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINES = r"[^\n]*+\n|[^\n]++"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32, as good as random, for each id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)]


def move_middles(documents: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50, unit: str = LINES) -> DataFrame:
    """``doc_id, n, form, output``, one row for each row of ``documents``; ``n`` is the number of units.

    ``percent`` of the texts are cut, and ``spm_percent`` of these have the form
    ``spm``.  Empty and NULL texts and those that contain a mark stay plain.
    """
    h1, h2, h3, h4 = _draws(F.col("doc_id"), seed)
    text = F.coalesce("text", F.lit(""))
    counted = documents.select("doc_id", text.alias("text"), F.regexp_count(text, F.lit(unit)).cast("bigint").alias("n"), h1.alias("h1"), h2.alias("h2"), h3.alias("h3"), h4.alias("h4"))
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    form = (
        F.when((F.col("text") == "") | marked | (F.col("h3") % 100 >= percent), PLAIN)
        .when(F.col("h4") % 100 < spm_percent, SPM)
        .otherwise(PSM)
    )
    one, two = F.col("h1") % (F.col("n") + 1), F.col("h2") % (F.col("n") + 1)
    drawn = counted.select("doc_id", "text", "n", form.alias("form"), F.least(one, two).alias("a"), F.greatest(one, two).alias("b"))
    pattern = F.concat(
        F.lit(rf"(?s)\A((?:{unit}){{"), F.col("a").cast("string"),
        F.lit(rf"}}+)((?:{unit}){{"), (F.col("b") - F.col("a")).cast("string"), F.lit(r"}+)(.*+)\z"),
    )
    order = F.when(F.col("form") == PSM, f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    output = F.when(F.col("form") == PLAIN, F.col("text")).otherwise(F.regexp_replace("text", pattern, order))
    return drawn.select("doc_id", "n", "form", output.alias("output"))


def parts_of(output: Column, form: Column) -> dict[str, Column]:
    """The ``prefix``, ``middle`` and ``suffix`` of a text that was cut; NULL for plain ones."""
    first = F.instr(output, F.when(form == PSM, SUFFIX).otherwise(PREFIX))
    last = F.instr(output, F.lit(MIDDLE))
    size = len(PREFIX)
    head = F.substr(output, F.lit(size + 1), first - size - 1)
    tail = F.substr(output, first + size, last - first - size)
    middle = F.substr(output, last + size)
    return {
        "prefix": F.when(form == PSM, head).when(form == SPM, tail),
        "middle": F.when(form != PLAIN, middle),
        "suffix": F.when(form == PSM, tail).when(form == SPM, head),
    }


def restored(output: Column, form: Column) -> Column:
    """The text as it was before its middle was moved."""
    parts = parts_of(output, form)
    return F.when(form == PLAIN, output).otherwise(F.concat(parts["prefix"], parts["middle"], parts["suffix"]))


def digests(moved: DataFrame) -> DataFrame:
    """Sizes of the parts in characters, and SHA-256 of each output and of the text rebuilt from it."""
    parts = parts_of(F.col("output"), F.col("form"))
    return moved.select(
        "doc_id", "n", "form",
        F.length(parts["prefix"]).cast("bigint").alias("prefix_chars"),
        F.length(parts["middle"]).cast("bigint").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
