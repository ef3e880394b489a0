"""Parse and reshape per-class counts from stored JSON and ingest records."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbsight.functions.json_text import parse_json_strict

# The format that writers emit: single-line JSON with alphabetic keys and optional spaces.
_SIMPLE_COUNTS_PATTERN = (
    r'\A\{(?:"[A-Za-z ]++": ?+[1-9][0-9]{0,8}+(?:, ?+(?=")|(?=\})))*+\}\z'
)


def parse_class_counts(labels: Column, classes: Sequence[str]) -> Column:
    """Parse JSON into a struct of per-class counts (null if absent). Return null if malformed.

    Creating a JSON parser for every short string would dominate report runtime, so simple inputs
    (nearly all) take a fast path using string functions. Anything else falls back to the parser.
    """
    fast_path = F.struct(
        *[_extract_simple_count(labels, label).alias(label) for label in classes]
    )
    fields = ",".join(f"`{label}`:int" for label in classes)
    fallback = parse_json_strict(labels, f"struct<{fields}>")
    return F.when(labels.rlike(_SIMPLE_COUNTS_PATTERN), fast_path).otherwise(fallback)


def _extract_simple_count(labels: Column, label: str) -> Column:
    key = f'"{label}":'
    entry = F.substring_index(F.substring_index(labels, key, -1), ",", 1)
    return F.when(
        F.contains(labels, F.lit(key)), F.substring_index(entry, "}", 1).cast("int")
    )


def fail_if_malformed(parsed: Column, labels: Column) -> Column:
    """Return ``parsed``, failing the job if ``labels`` is non-null but could not be parsed."""
    error = F.raise_error(F.concat(F.lit("Malformed labels: "), labels))
    return F.coalesce(parsed, F.when(labels.isNotNull(), error))


def canonical_counts(counts: Column) -> Column:
    """Build a join key that matches if and only if two count maps have the same entries."""
    return F.sort_array(F.map_entries(counts))


def entry_counts(entries: Column, classes: Sequence[str]) -> dict[str, Column]:
    """Extract per-class counts from an ingest record's ``(label, n)`` array, null if absent."""
    counts = F.map_from_entries(entries)
    return {label: counts[label] for label in classes}


def unpivot_classes(classes: Sequence[str], **measures: str) -> Column:
    """Unpivot per-class columns into one row per class, with ``label`` and the named measures.

    For example, ``unpivot_classes(["car", "bus"], total="sum_{}")`` unpivots ``sum_car`` and
    ``sum_bus`` into ``total``.
    """

    def build_struct_sql(label: str) -> str:
        fields = [
            f"`{template.format(label)}` AS {name}"
            for name, template in measures.items()
        ]
        return f"struct('{label}' AS label, {', '.join(fields)})"

    return F.expr(f"inline(array({', '.join(map(build_struct_sql, classes))}))")


def class_avg_exprs(classes: Sequence[str]) -> list[Column]:
    """Return an ``avg_CLASS`` aggregate expression for each class column."""
    return [F.avg(label).alias(f"avg_{label}") for label in classes]


def class_sum_exprs(classes: Sequence[str]) -> list[Column]:
    """Return a ``sum_CLASS`` aggregate expression for each class column."""
    return [F.sum(label).alias(f"sum_{label}") for label in classes]
