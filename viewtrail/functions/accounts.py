"""Account ids anywhere in a text: finding them, and replacing them by pseudonyms.

A text names an account where a viewer or owner key is followed by ``=``, plain or
percent-encoded, and digits. This is wider than attributing a request to its viewer
(:mod:`viewtrail.functions.logline`): referers, state blobs and lines that do not
parse name accounts too.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The digits of an id: a whole run of them right after a key and its equals sign. Looking
#: for a digit first spares the look back at every other character.
ID_PATTERN = r"(?=[0-9])(?<=opensocial_(?:viewer|owner)_id(?:=|%3D|%3d))[0-9]++"

#: Ids are numbers of 31 bits, without 0. They are taken apart into 16 and 15 bits.
HIGH, LOW = 0xFFFF, 0x7FFF
ROUNDS = 10


def accounts_in(text: Column) -> Column:
    """All account ids from 1 to 2147483647 that a text names, as an array of INT; leading zeros don't count."""
    ids = F.transform(F.regexp_extract_all(text, F.lit(ID_PATTERN), F.lit(0)), lambda digits: digits.try_cast("int"))
    return F.coalesce(F.filter(ids, lambda i: i > 0), F.array().cast("array<int>"))


def key_of(secret: str) -> str:
    """The key that a secret of any length stands for."""
    if not secret:
        raise ValueError("pseudonyms need a secret")
    return hashlib.sha256(secret.encode()).hexdigest()


def pseudonym_of(account: Column, secret: str) -> Column:
    """The pseudonym of an account id, a BIGINT from 1 to 2147483647 like the id.

    Different ids have different pseudonyms: a Feistel network changes one part
    of the number at a time by a keyed hash of the other, which can be undone only with
    the key. It maps the numbers from 0 on onto themselves; the one id that comes out as
    0 goes through it once more.

    The key is part of the query plan. Keep event logs and ``explain`` output as safe as the
    secret, or hide them with ``spark.sql.redaction.string.regex``.
    """
    key = key_of(secret)

    def change(number: Column, step: Column) -> Column:
        high = step % 2 == 0
        other = F.when(high, number.bitwiseAND(LOW)).otherwise(F.shiftright(number, 15))
        digest = F.sha2(F.concat_ws(":", F.lit(key), step.cast("string"), other.cast("string")), 256)
        bits = F.xxhash64(digest)
        return number.bitwiseXOR(F.when(high, F.shiftleft(bits.bitwiseAND(HIGH), 15)).otherwise(bits.bitwiseAND(LOW)))

    steps = F.sequence(F.lit(0), F.lit(ROUNDS - 1))
    permuted = lambda number: F.aggregate(steps, number, change)
    once = F.transform(F.array(permuted(account.cast("bigint"))), lambda n: F.when(n == 0, permuted(n)).otherwise(n))
    return once[0]


def with_pseudonyms(text: Column, secret: str) -> Column:
    """The text with every account id in it replaced by its pseudonym, and all else as it was.

    Digits that are no id (0, or beyond 2147483647) stay. A line mostly names the same
    account several times, so each pseudonym is made once a text.
    """
    between = F.split(text, ID_PATTERN, -1)
    digits = F.regexp_extract_all(text, F.lit(ID_PATTERN), F.lit(0))

    def replaced(run: Column) -> Column:
        account = run.try_cast("int")
        return F.when(account > 0, pseudonym_of(account, secret).cast("string")).otherwise(run)

    def rewritten(found: Column) -> Column:
        own = F.array_distinct(found)
        new = F.map_from_arrays(own, F.transform(own, replaced))
        join = lambda new: F.array_join(F.zip_with(between, found, lambda before, run: F.concat(before, F.coalesce(new[run], F.lit("")))), "")
        return F.transform(F.array(new), join)[0]

    return F.transform(F.array(digits), rewritten)[0]
