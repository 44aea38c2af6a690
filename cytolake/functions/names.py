"""Helpers for parsing and formatting gene symbols, sample tags, modalities and result column names."""

from __future__ import annotations

import functools
import operator
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Case-insensitive prefix patterns for mitochondrial, ribosomal and haemoglobin gene symbols.
GENE_GROUPS = {"mt": "MT-", "ribo": "RP[SL]", "hb": "HB[^(P)]"}
# Sample-tag calls that do not identify a single sample.
MULTIPLET = "multiplet"
UNDETERMINED = "undetermined"
MISSING_LABEL = "nan"


def column(name: str) -> Column:
    """Reference a column by its backtick-quoted name, so names with dots such as ``leiden_0.2`` resolve."""
    return F.col("`" + name.replace("`", "``") + "`")


def gene_matches(gene: Column, *patterns: str) -> Column:
    """Check whether a gene symbol starts with any of the regex patterns, ignoring case.

    When all patterns start with literal letters, a cheap first-character check skips the regex for most symbols.
    """
    matches = functools.reduce(
        operator.or_,
        [gene.rlike(f"^(?iu:{pattern})") for pattern in patterns],
        F.lit(False),
    )
    if all(re.fullmatch(r"[A-Za-z]{2}[^|]*", pattern) for pattern in patterns):
        return (
            F.ascii(gene)
            .bitwiseOR(0x20)
            .isin([ord(pattern[0].lower()) for pattern in patterns])
            & matches
        )
    return matches


def tag_contains(sample_name: Column, *keywords: str) -> Column:
    """Check whether a sample tag contains any of the keywords, ignoring ASCII case. False for a null tag."""
    return F.coalesce(sample_name.rlike("(?i)" + "|".join(keywords)), F.lit(False))


def is_valid_sample(sample_name: Column) -> Column:
    return ~tag_contains(sample_name, MULTIPLET, UNDETERMINED)


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def modality_name(assay: Column) -> Column:
    """Convert an assay name to a lowercase modality, mapping ``adt`` (antibody-derived tags) to ``prot``."""
    return F.when(F.lower(assay) == "adt", "prot").otherwise(F.lower(assay))


def label_text(label: Column) -> Column:
    """Cast a label to a string for reports, replacing null with ``MISSING_LABEL``."""
    return F.coalesce(label.cast("string"), F.lit(MISSING_LABEL))


def source_sample() -> Column:
    """Build the report label that combines a cell's source file and sample."""
    return F.concat_ws(" | ", "source_file", label_text(F.col("sample_name"))).alias(
        "source_sample"
    )


def with_repeat_suffix(name: Column, occurrence_idx: Column) -> Column:
    """Add a suffix to duplicate names: ``name`` for the first occurrence, then ``name-1``, ``name-2`` and so on."""
    return F.when(occurrence_idx > 0, F.concat_ws("-", name, occurrence_idx)).otherwise(
        name
    )


def clustering_parts(cluster_col: Column) -> dict[str, Column]:
    """Parse the method and resolution from a clustering name such as ``leiden_0.2_wnn``."""
    parts = F.split(cluster_col, "_")
    return {
        "cluster_type": F.get(parts, 0),
        "resolution": F.get(parts, 1).try_cast("double"),
    }
