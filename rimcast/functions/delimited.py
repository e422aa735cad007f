"""Parse CSV lines whose column count is not known in advance."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quote is only special at the start of a field; inside a quoted section it is escaped by doubling.
_QUOTED = r'"([^"]*+(?:""[^"]*+)*+)"'
_FIELD = rf'(?:{_QUOTED}|(?!"))[^,]*+'


def has_unclosed_quote(column: str, starts_inside: bool = False) -> Column:
    """Check whether a line ends inside a quoted field. Set ``starts_inside`` if the line begins inside one."""
    line = F.concat(F.lit('"' * starts_inside), column, F.lit(","))
    return F.when(
        F.col(column).contains('"'), ~line.rlike(rf"^(?:{_FIELD},)++\z")
    ).otherwise(starts_inside)


def split_fields(column: str) -> Column:
    """Split a line into unquoted, untrimmed fields. Return null if it has an unclosed quote."""
    line = f"`{column}`"
    return F.expr(rf"""CASE
            WHEN NOT contains({line}, '"') THEN split({line}, ',')
            WHEN concat({line}, ',') RLIKE r'^(?:{_FIELD},)++\z' THEN transform(
                regexp_extract_all(concat({line}, ','), r'({_FIELD}),', 1),
                field -> concat(
                    replace(regexp_extract(field, r'^{_QUOTED}', 1), '""', '"'),
                    regexp_replace(field, r'^{_QUOTED}', '')))
        END""")
