"""Text reports as the terminal menu prints them, built as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EMPTY_ID_MESSAGE = "Error: Disease ID cannot be empty."
NO_CANDIDATES_MESSAGE = "Ups! No compounds on sight"
CANDIDATES_HEADER = "Here is the compunds list:\nname\t\tid\n"


def profile_report(name: Column, drugs: Column, locations: Column, genes: Column) -> Column:
    """Four labelled lines; lists joined by ', ', one tab after each label.
    A null name prints as 'None', as the menu does."""
    return F.concat(
        F.lit("DISEASE:\t"), F.coalesce(name, F.lit("None")),
        F.lit("\nDRUGS:\t"), F.array_join(drugs, ", "),
        F.lit("\nLOCATIONS:\t"), F.array_join(locations, ", "),
        F.lit("\nGENES:\t"), F.array_join(genes, ", "),
    )


def candidates_report(compounds: Column) -> Column:
    """A header plus one 'name<TAB>(id)' line per (id, name) record, in the
    order given, or the none-found message for an empty or null list."""
    lines = F.transform(compounds, lambda c: F.concat(c["name"], F.lit("\t("), c["id"], F.lit(")")))
    return (F.when(F.coalesce(F.size(compounds), F.lit(0)) <= 0, F.lit(NO_CANDIDATES_MESSAGE))
            .otherwise(F.concat(F.lit(CANDIDATES_HEADER), F.array_join(lines, "\n"))))
