"""Validation of typed literals."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, substring, when

from ontoprobe.vocabulary import XSD

# Regex for the lexical space of each supported XML Schema datatype.
LEXICAL_SPACES = {
    XSD + "boolean": "true|false|1|0",
    XSD + "integer": "[+-]?[0-9]++",
    XSD + "decimal": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)",
    XSD
    + "date": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:Z|[+-](?:(?:0[0-9]|1[0-3]):[0-5][0-9]|14:00))?",
}


def is_ill_typed(text: Column, datatype: Column) -> Column:
    """Return true if the datatype is supported and the full, untrimmed text is not a valid value for it."""
    is_well_formed = coalesce(
        *(
            when(datatype == type_iri, text.rlike(rf"\A(?:{pattern})\z"))
            for type_iri, pattern in LEXICAL_SPACES.items()
        )
    )
    is_invalid_date = (datatype == XSD + "date") & substring(text, 1, 10).try_cast(
        "date"
    ).isNull()
    return datatype.isin(*LEXICAL_SPACES) & (~is_well_formed | is_invalid_date)
