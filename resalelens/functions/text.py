"""Text rules of the listing table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The marketplace's marker for listings without a brand.
UNBRANDED = "sem marca"
# Slug prefix of women's clothing subcategories, dropped from report labels.
WOMENS_CLOTHING_PREFIX = "mocas-roupas-"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def subcategory_label(slug="subcategory", prefix: str = WOMENS_CLOTHING_PREFIX) -> Column:
    """Readable label of a slug: every occurrence of the prefix removed, then '-' made ' '."""
    return F.replace(F.replace(_c(slug), F.lit(prefix), F.lit("")), F.lit("-"), F.lit(" "))


def is_branded(brand="brand", unbranded: str = UNBRANDED) -> Column:
    """True for a real brand: not NULL and not exactly the unbranded marker (case-sensitive)."""
    b = _c(brand)
    return b.isNotNull() & (b != F.lit(unbranded))


def normal_form(text) -> Column:
    """Spaces trimmed at both ends, then lower-cased; used to spot spelling variants."""
    return F.lower(F.trim(_c(text)))


def title_words(text) -> Column:
    """Words of a text in order: runs of letters and decimal digits in lower case, accents kept."""
    return F.regexp_extract_all(F.lower(_c(text)), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
