"""Text cleaning for hand-typed request fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from the ends of hand-typed fields: ASCII space, tab,
# line feed, vertical tab, form feed and carriage return, then the Unicode space
# separators (no-break, ogham, en quad to hair space, line and paragraph
# separators, narrow no-break, medium mathematical and ideographic space).
OUTER_SPACE = (" \t\n\x0b\x0c\r"
               "\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")

# Operation spellings accepted from tellers and clients, case-sensitive, and the
# ledger operation each one means.
OP_SPELLINGS = {
    "deposit": "deposit",
    "DEPOSITO": "deposit",
    "deposito": "deposit",
    "withdrawal": "withdrawal",
    "LEVANTAMENTO": "withdrawal",
    "levantamento": "withdrawal",
    "inquiry": "inquiry",
    "SALDO": "inquiry",
}


def trim_space(c: Column) -> Column:
    """Strip outer white space (Unicode spaces included); blank text becomes null.

    A character-set trim, linear in the text and free of regex backtracking.
    """
    return F.nullif(F.trim(c, F.lit(OUTER_SPACE)), F.lit(""))


def translate_op(trimmed: Column) -> Column:
    """The ledger operation named by an already trimmed spelling, else null."""
    mapping = F.create_map(*[F.lit(x) for pair in OP_SPELLINGS.items() for x in pair])
    return F.when(trimmed.isNotNull(), F.element_at(mapping, trimmed))
