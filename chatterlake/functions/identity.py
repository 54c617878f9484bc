"""Pseudonyms for user ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_LENGTH = 12


def pseudonymize(user_id: str, salt: str, length: int = KEY_LENGTH) -> Column:
    """The first ``length`` hex digits of SHA-256 over the salt and the id; null only for a null id."""
    # Spelling out the null case turns a later "key is not null" into a filter on the id at the scan.
    digest = F.sha2(F.concat_ws("", F.lit(salt), F.expr(user_id)), 256)
    key = F.coalesce(F.substring(digest, 1, length), F.lit(""))
    return F.when(F.expr(f"({user_id}) IS NOT NULL"), key)
