"""Validate measure requests before any data is read."""

from collections.abc import Collection, Sequence

from shelftally.errors import RequestError
from shelftally.measures.catalog import MEASURES, resolve_dependencies
from shelftally.model.selection import DATE_COLUMNS, Slicers
from shelftally.model.star import StarModel
from shelftally.operators.ranking import RANKING_COLUMNS
from shelftally.schemas import LINE_COLUMNS

QUARANTINE_PREFIX = "quarantine."


def validate_request(
    model: StarModel,
    measures: Sequence[str],
    by: Sequence[str],
    slicers: Slicers,
    supported_measures: Collection[str] = MEASURES,
) -> None:
    """Raise ``RequestError`` for unsupported measures, or columns or slicers invalid for the model."""
    columns = [*DATE_COLUMNS]
    for key, attributes in model.attributes.items():
        columns += [key, *attributes]
    _validate_names("measure", measures, supported_measures)
    _validate_names("column", by, columns)
    _validate_names(
        "slicer", slicers, columns + [QUARANTINE_PREFIX + name for name in LINE_COLUMNS]
    )
    if any(isinstance(members, str) for members in slicers.values()):
        raise RequestError("A slicer takes a list of members, not a single text")
    if any(None in slicers.get(name, ()) for name in DATE_COLUMNS):
        raise RequestError(
            "Unreadable labels form no month, so a slicer cannot choose them"
        )
    if {*RANKING_COLUMNS} & {*resolve_dependencies(measures)} and not {
        model.product_key,
        "product_name",
    } & {*by}:
        raise RequestError(
            f"Ranking needs product_name or {model.product_key} among the columns"
        )
    if "rows_unmapped_category" in measures and "clean_therapy_area" not in columns:
        raise RequestError("A model keyed by SKU has no therapy areas")


def _validate_names(
    kind: str, requested: Collection[str], allowed: Collection[str]
) -> None:
    if unknown := [name for name in requested if name not in allowed]:
        raise RequestError(
            f"Unknown {kind} {unknown[0]!r}; choose from {', '.join(allowed)}"
        )
    if len(set(requested)) < len(requested):
        raise RequestError(f"A {kind} is named twice in {list(requested)}")
