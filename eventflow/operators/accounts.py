"""Account service rules replayed over a request log: register and login outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: request operations
LOGIN = 1
REGISTER = 2

#: error codes and their messages
NAME_REQUIRED = (100, "name is required")
UNKNOWN_OPERATION = (101, "unknown operation")


def account_outcomes(df: DataFrame, name: str = "name", credential: str = "credential", op: str = "op",
                     order: str = "request_id") -> DataFrame:
    """Outcome of each request under the account rules; credentials never reach the output.

    First match wins: a null or empty name is error 100; REGISTER succeeds only
    for the name's first REGISTER (``registered``, else ``already_registered``);
    LOGIN succeeds when that earlier registration carried the same non-null
    credential (``login_ok``, else ``login_failed``); any other operation is
    error 101.  Each name's registration is found with a partial aggregate and
    joined back, so a busy name is never gathered in one task.
    Output: ``order, name, outcome, error_code, reason``.
    """
    valid = F.col(name).isNotNull() & (F.col(name) != "")
    reg = (df.where(valid & (F.col(op) == REGISTER))
             .groupBy(name)
             .agg(F.min(F.struct(F.col(order).alias("o"), F.col(credential).alias("c"))).alias("_reg")))
    j = df.join(reg, name, "left")
    is_first_reg = F.col(order) == F.col("_reg.o")
    login_ok = ((F.col("_reg.o") < F.col(order)) & F.col("_reg.c").isNotNull()
                & (F.col(credential) == F.col("_reg.c")))
    outcome = (F.when(~valid | F.col(name).isNull(), "error")
               .when(F.col(op) == REGISTER, F.when(is_first_reg, "registered").otherwise("already_registered"))
               .when(F.col(op) == LOGIN, F.when(F.coalesce(login_ok, F.lit(False)), "login_ok").otherwise("login_failed"))
               .otherwise("error"))
    code = (F.when(~valid | F.col(name).isNull(), F.lit(NAME_REQUIRED[0]))
            .when(F.col(op).isin(REGISTER, LOGIN), F.lit(None))
            .otherwise(F.lit(UNKNOWN_OPERATION[0])))
    reason = (F.when(~valid | F.col(name).isNull(), F.lit(NAME_REQUIRED[1]))
              .when(F.col(op).isin(REGISTER, LOGIN), F.lit(None))
              .otherwise(F.lit(UNKNOWN_OPERATION[1])))
    keep = [c for c in df.columns if c not in (credential,)]
    return j.select(*keep, outcome.alias("outcome"), code.cast("int").alias("error_code"),
                    reason.cast("string").alias("reason"))
