"""A copy of the extract that can be given to others."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.plans.repeats import transfer_ordinals


def shareable_extract(extract: DataFrame, secret: str | None = None) -> DataFrame:
    """The extract without profile ids, transfer ids and comments, in the order of its new keys.

    ``profile_key`` is a hash of the id and ``secret``, without which nobody can check a guessed id. By default
    the secret is random and forgotten. ``transfer_no`` numbers a profile's transfers by date, then id.
    """
    numbers = transfer_ordinals(extract).select("profile_id", "transfer_id", F.col("ordinal").cast("bigint").alias("transfer_no"))
    key = F.sha2(F.concat_ws(":", F.lit(secret or secrets.token_hex(32)), "profile_id"), 256).alias("profile_key")
    kept = [c for c in extract.columns if c not in ("profile_id", "transfer_id", "ces_comment")]
    place = kept.index("transaction_date")
    copy = extract.join(numbers, ["profile_id", "transfer_id"], "left").select(key, *kept[:place], "transfer_no", *kept[place:])
    return copy.orderBy("profile_key", "transfer_no", "transaction_date")
