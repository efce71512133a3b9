"""Saved sender profiles: default-flag rules and batch merges of profile changes.

The service applies profile requests one at a time.  Here a batch of
requests becomes a function from (current profiles, requests) to (next
profiles, rejected requests) whose result equals the one-by-one application
in ``seq`` order.

Creations, edits and deletions each have a closed form built from grouped
aggregates, so a user with very many profiles or requests is reduced to a
few aggregate rows per task.  A batch that mixes all three kinds is folded
owner by owner in one pass over sorted rows; the same fold serves as the
sequential model the closed forms are tested against.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from giftledger.operators.validate import validate_sender_profiles

PROFILE_COLUMNS = ["id", "user_id", "name", "address", "is_default", "created_at"]


def _newest_key() -> Column:
    """Sort key whose minimum is the newest profile (NULL time first, then smallest id)."""
    return F.struct(F.col("created_at").isNotNull().alias("a"), (-F.unix_micros("created_at")).alias("b"),
                    F.col("id").alias("c"))


def oldest_key() -> Column:
    """Sort key whose minimum is the oldest profile (NULL time last, then smallest id)."""
    return F.struct(F.col("created_at").isNull().alias("a"), F.unix_micros("created_at").alias("b"),
                    F.col("id").alias("c"))


def repair_default_profiles(profiles: DataFrame) -> DataFrame:
    """Keep only the newest default per user; NULL flags become false.

    The winner per user is a ``min_by`` aggregate (partial then final), not a
    window, so a user with a huge number of profiles stays cheap.
    """
    flagged = profiles.filter(F.col("is_default") == F.lit(True))
    winners = flagged.groupBy("user_id").agg(F.min_by("id", _newest_key()).alias("_keep"))
    keep = winners.select(F.col("_keep").alias("id"), F.lit(True).alias("_win"))
    return (profiles.join(keep, "id", "left")
            .withColumn("is_default", F.coalesce(F.col("_win"), F.lit(False)))
            .drop("_win"))


def backfill_default_profiles(profiles: DataFrame) -> DataFrame:
    """Mark each user's oldest profile as default; other flags stay as stored."""
    oldest = profiles.groupBy("user_id").agg(F.min_by("id", oldest_key()).alias("_first"))
    mark = oldest.select(F.col("_first").alias("id"), F.lit(True).alias("_first_flag"))
    return (profiles.join(mark, "id", "left")
            .withColumn("is_default", F.when(F.col("_first_flag"), F.lit(True)).otherwise(F.col("is_default")))
            .drop("_first_flag"))


def list_sender_profiles(profiles: DataFrame) -> DataFrame:
    """After repair: default first, then newest first, with the user's profile count."""
    from giftledger.operators.ranking import ordered_rank

    p = repair_default_profiles(profiles)
    order = [F.col("is_default").desc(), F.col("created_at").desc_nulls_first(), F.col("id").asc()]
    counts = p.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_count"))
    return (ordered_rank(p, ["user_id"], order, "position").withColumn("position", F.col("position").cast("int"))
            .join(counts, "user_id")
            .select("user_id", "position", "id", "name", "address", "is_default", "created_at", "total_count"))


def default_sender_profiles(profiles: DataFrame) -> DataFrame:
    """After repair: each user's default profile, or no row."""
    return (repair_default_profiles(profiles).filter(F.col("is_default"))
            .select("user_id", "id", "name", "address", "created_at"))


def _new_ids(profiles: DataFrame, requests: DataFrame) -> Column:
    """Ids for created profiles, distinct per request seq and outside the stored ids.

    Ids are opaque 64-bit values: new ones go above the largest stored id,
    or below the smallest when there is no room above.
    """
    ids = profiles.agg(F.min("id").alias("lo"), F.max("id").alias("hi")).first()
    seqs = requests.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    lo_id, hi_id = ids["lo"] or 0, ids["hi"] or 0
    first, span = seqs["lo"] or 0, (seqs["hi"] or 0) - (seqs["lo"] or 0)
    if hi_id + 1 + span < (1 << 63):
        return (F.lit(hi_id + 1) + (F.col("seq") - F.lit(first))).cast("bigint")
    if lo_id - 1 - span > -(1 << 63):
        return (F.lit(lo_id - 1) - (F.col("seq") - F.lit(first))).cast("bigint")
    raise ValueError("no free id range for new profiles")


def _with_ref(df: DataFrame, new_col: str = "_new_seq") -> DataFrame:
    return df.withColumn("ref", F.when(F.col(new_col).isNotNull(), F.concat(F.lit("seq:"), F.col(new_col).cast("string")))
                         .otherwise(F.concat(F.lit("id:"), F.col("id").cast("string"))))


def _reject(df: DataFrame, reason: Column) -> DataFrame:
    return df.select("seq", "action", "profile_id", "user_id", reason.alias("reason"))


def add_sender_profiles(profiles: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply valid creations in seq order; returns (profiles after, rejected requests).

    A creation is default when flagged or when its user had no profile
    before it.  The user's final default is the latest default creation,
    else the repaired stored default.
    """
    base = repair_default_profiles(profiles).select(*PROFILE_COLUMNS)
    checked = validate_sender_profiles(changes.filter(F.col("action") == "create"))
    valid = checked.filter(F.size("errors") == 0)
    rejects = _reject(checked.filter(F.size("errors") > 0), F.lit("invalid"))

    had = base.groupBy("user_id").agg(F.lit(True).alias("_had"))
    first_seq = valid.groupBy("user_id").agg(F.min("seq").alias("_first_seq"))
    creates = (valid.join(had, "user_id", "left").join(first_seq, "user_id")
               .withColumn("_default", F.col("is_default")
                           | (F.col("_had").isNull() & (F.col("seq") == F.col("_first_seq")))))
    last_default = creates.filter("_default").groupBy("user_id").agg(F.max("seq").alias("_win_seq"))

    new_rows = creates.join(last_default, "user_id", "left").select(
        _new_ids(profiles, changes).alias("id"), "user_id", "name", "address",
        F.coalesce(F.col("seq") == F.col("_win_seq"), F.lit(False)).alias("is_default"),
        F.col("ts").alias("created_at"), F.col("seq").alias("_new_seq"))
    old_rows = (base.join(last_default, "user_id", "left")
                .withColumn("is_default", F.col("is_default") & F.col("_win_seq").isNull())
                .select(*PROFILE_COLUMNS, F.lit(None).cast("bigint").alias("_new_seq")))
    out = _with_ref(old_rows.unionByName(new_rows))
    return out.select("ref", *PROFILE_COLUMNS), rejects


def _owned_requests(base: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests with the addressed profile's owner; reason for those that cannot apply."""
    owners = base.select(F.col("id").alias("profile_id"), F.col("user_id").alias("_owner"))
    r = requests.join(owners, "profile_id", "left")
    reason = (F.when(F.col("_owner").isNull(), F.lit("not_found"))
              .when(F.col("_owner") != F.col("user_id"), F.lit("forbidden")))
    return r.withColumn("_reason", reason)


def update_sender_profiles(profiles: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply valid edits by owners in seq order; returns (profiles after, rejected requests).

    Name and address come from the profile's last edit.  The default is the
    profile of the user's last 'true' edit unless a later 'false' edit
    cleared it; without a 'true' edit the stored default stays unless a
    'false' edit clears it.
    """
    base = repair_default_profiles(profiles).select(*PROFILE_COLUMNS)
    checked = validate_sender_profiles(changes.filter(F.col("action") == "update"))
    owned = _owned_requests(base, checked)
    reason = F.when(F.size("errors") > 0, F.lit("invalid")).otherwise(F.col("_reason"))
    owned = owned.withColumn("_reason", reason)
    rejects = _reject(owned.filter(F.col("_reason").isNotNull()), F.col("_reason"))
    ok = owned.filter(F.col("_reason").isNull())

    last_edit = ok.groupBy("profile_id").agg(
        F.max_by(F.struct("name", "address"), "seq").alias("_edit"),
        F.max(F.when(F.col("is_default") == F.lit(False), F.col("seq"))).alias("_last_false"))
    last_true = ok.filter(F.col("is_default") == F.lit(True)).groupBy("user_id").agg(
        F.max("seq").alias("_t_seq"), F.max_by("profile_id", "seq").alias("_t_pid"))

    p = (base.join(last_edit.withColumnRenamed("profile_id", "id"), "id", "left")
         .join(last_true, "user_id", "left"))
    cleared_after = F.coalesce(F.col("_last_false") > F.coalesce(F.col("_t_seq"), F.lit(-(1 << 62))), F.lit(False))
    default = (F.when(F.col("_t_seq").isNotNull(), (F.col("id") == F.col("_t_pid")) & ~cleared_after)
               .otherwise(F.col("is_default") & F.col("_last_false").isNull()))
    out = p.select("id", "user_id",
                   F.coalesce(F.col("_edit.name"), F.col("name")).alias("name"),
                   F.when(F.col("_edit").isNotNull(), F.col("_edit.address")).otherwise(F.col("address")).alias("address"),
                   default.alias("is_default"), "created_at")
    return out, rejects


def delete_sender_profiles(profiles: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply deletions by owners in seq order; returns (profiles after, rejected requests).

    A profile's first owner deletion applies and later ones are rejected.
    When a user's default is deleted, the oldest surviving profile becomes
    the default, which is what promoting at every step amounts to.
    """
    base = repair_default_profiles(profiles).select(*PROFILE_COLUMNS)
    deletes = changes.filter(F.col("action") == "delete")
    owned = _owned_requests(base, deletes)
    # Refused requests don't count: only an owner's earlier deletion makes a later one too late.
    first = Window.partitionBy("profile_id", F.col("_reason").isNull()).orderBy("seq")
    owned = owned.withColumn("_n", F.when(F.col("_reason").isNull(), F.row_number().over(first)))
    owned = owned.withColumn("_reason", F.when(F.col("_n") > 1, F.lit("not_found")).otherwise(F.col("_reason")))
    rejects = _reject(owned.filter(F.col("_reason").isNotNull()), F.col("_reason"))
    gone = owned.filter(F.col("_reason").isNull()).select(F.col("profile_id").alias("id"))

    lost_default = (base.join(gone, "id", "left_semi").filter("is_default")
                    .select("user_id", F.lit(True).alias("_lost")).distinct())
    survivors = base.join(gone, "id", "left_anti")
    promote = (survivors.join(lost_default, "user_id", "left_semi").groupBy("user_id")
               .agg(F.min_by("id", oldest_key()).alias("_promoted")))
    out = (survivors.join(promote, "user_id", "left")
           .withColumn("is_default", F.col("is_default") | F.coalesce(F.col("id") == F.col("_promoted"), F.lit(False)))
           .select(*PROFILE_COLUMNS))
    return out, rejects


FOLD_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("ref", T.StringType()), T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()), T.StructField("is_default", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()), T.StructField("seq", T.LongType()),
    T.StructField("action", T.StringType()), T.StructField("profile_id", T.LongType()),
    T.StructField("reason", T.StringType()),
])


_ID_COLUMNS = ("id", "user_id", "seq", "profile_id", "new_id", "grp")


def _int(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else int(v)


def _oldest_order(p: dict) -> tuple:
    ts = p["created_at"]
    return (ts is None, 0 if ts is None else pd.Timestamp(ts).value, p["id"])


class _Owner:
    """One owner's profiles while that owner's requests are applied, each in time logarithmic in their number.

    At most one profile is the default.  The oldest one is found by a heap,
    from which deleted profiles go when they come up.
    """

    def __init__(self, others: int):
        self.others = others
        self.profiles: dict[int, dict] = {}
        self.oldest: list[tuple] = []
        self.default: int | None = None

    def add(self, ref: str, pid: int, r, default: bool) -> None:
        self.profiles[pid] = {"ref": ref, "id": pid, "user_id": int(r.user_id), "name": r.name, "address": r.address,
                              "created_at": None if pd.isna(r.created_at) else r.created_at}
        heapq.heappush(self.oldest, _oldest_order(self.profiles[pid]))
        if default:
            self.default = pid

    def apply(self, r) -> str | None:
        """Apply a request; returns the reason if it is rejected."""
        flag = None if pd.isna(r.is_default) else bool(r.is_default)
        if r.action in ("create", "update") and r.invalid:
            return "invalid"
        if r.action == "create":
            self.add(f"seq:{int(r.seq)}", int(r.new_id), r, bool(flag) or (not self.profiles and not self.others))
            return None
        pid = _int(r.profile_id)
        if pid not in self.profiles:
            return "not_found"
        if self.profiles[pid]["user_id"] != int(r.user_id):
            return "forbidden"
        if r.action == "update":
            self.profiles[pid] |= {"name": r.name, "address": r.address}
            if flag:
                self.default = pid
            elif flag is False and self.default == pid:
                self.default = None
        elif r.action == "delete":
            del self.profiles[pid]
            if self.default == pid:
                while self.oldest and self.oldest[0][-1] not in self.profiles:
                    heapq.heappop(self.oldest)
                self.default = self.oldest[0][-1] if self.oldest else None
        else:
            return "unknown_action"
        return None

    def rows(self) -> list[dict]:
        return [{"kind": "profile", "is_default": pid == self.default, **p} for pid, p in self.profiles.items()]


def _fold_frame(out: list[dict]) -> pd.DataFrame:
    frame = pd.DataFrame(out, columns=[f.name for f in FOLD_SCHEMA.fields], dtype=object)
    for f in FOLD_SCHEMA.fields:
        if isinstance(f.dataType, T.BooleanType):
            frame[f.name] = frame[f.name].astype("boolean")
        elif isinstance(f.dataType, T.TimestampType):
            frame[f.name] = pd.to_datetime(frame[f.name])
        else:
            col = frame[f.name].astype(object)
            frame[f.name] = col.where(col.notna(), None)
    return frame


def fold_partition(batches):
    """Fold every owner of a partition sorted by (grp, order, seq), row by row; an owner may span batches."""
    owner, key = None, None
    for pdf in batches:
        out: list[dict] = []
        for r in pdf.itertuples(index=False):
            if r.grp != key:
                out += owner.rows() if owner else []
                owner, key = _Owner(int(r.n_other)), r.grp
            if r.kind == "profile":
                owner.add(f"id:{int(r.id)}", int(r.id), r, bool(r.is_default))
            elif reason := owner.apply(r):
                out.append({"kind": "reject", "seq": int(r.seq), "action": r.action, "profile_id": _int(r.profile_id),
                            "user_id": int(r.user_id), "reason": reason})
        if out:
            yield _fold_frame(out)
    if owner:
        yield _fold_frame(owner.rows())


def apply_profile_changes(profiles: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply a mixed batch of creations, edits and deletions in seq order.

    Requests are grouped by the owner of the profile they address (the
    requester for creations and unknown profiles).  Owners without requests
    pass through untouched.  For the others only the profiles a request can
    affect enter the fold: the ones it addresses, the default, and the d+1
    oldest (d = the owner's deletions, so the oldest survivor is among them);
    the rest are non-default, never deleted, and only counted.  Rows are
    clustered by owner and sorted (profiles first, then requests by seq), and
    one pass over each partition folds owner after owner.
    """
    base = repair_default_profiles(profiles).select(*PROFILE_COLUMNS)
    errs = validate_sender_profiles(changes).select("seq", (F.size("errors") > 0).alias("invalid"),
                                                    F.col("is_default").alias("_flag"))
    owners = base.select(F.col("id").alias("profile_id"), F.col("user_id").alias("_owner"))
    req = (changes.join(errs, "seq", "left").join(owners, "profile_id", "left")
           .withColumn("grp", F.when(F.col("action") == "create", F.col("user_id"))
                       .otherwise(F.coalesce("_owner", "user_id"))))

    per_owner = req.groupBy(F.col("grp").alias("user_id")).agg(
        F.count(F.when(F.col("action") == "delete", F.lit(1))).alias("_d"))
    addressed = (req.filter(F.col("profile_id").isNotNull()).select(F.col("profile_id").alias("id"))
                 .distinct().withColumn("_addressed", F.lit(True)))
    touched = base.join(per_owner, "user_id")
    untouched = base.join(per_owner, "user_id", "left_anti")
    oldest = Window.partitionBy("user_id").orderBy(F.col("created_at").asc_nulls_last(), F.col("id").asc())
    touched = (touched.join(addressed, "id", "left")
               .withColumn("_old", F.row_number().over(oldest))
               .withColumn("_in", F.col("is_default") | F.col("_addressed").isNotNull()
                           | (F.col("_old") <= F.col("_d") + 1)))
    others = touched.groupBy(F.col("user_id").alias("grp")).agg(
        F.count(F.when(~F.col("_in"), F.lit(1))).alias("n_other"))
    kept_out = touched.filter(~F.col("_in")).select(*PROFILE_COLUMNS)

    req = req.join(others, "grp", "left").select(
        F.lit("change").alias("kind"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("bigint").alias("id"),
        "user_id", "name", "address", F.col("_flag").alias("is_default"), F.col("ts").alias("created_at"), "seq",
        "action", "profile_id", F.lit(None).cast("string").alias("reason"),
        F.coalesce("invalid", F.lit(False)).alias("invalid"),
        F.when(F.col("action") == "create", _new_ids(profiles, changes)).alias("new_id"), "grp",
        F.lit(1).alias("ord"), F.coalesce("n_other", F.lit(0)).cast("bigint").alias("n_other"))
    prof = touched.filter("_in").join(others.withColumnRenamed("grp", "user_id"), "user_id", "left").select(
        F.lit("profile").alias("kind"), F.lit(None).cast("string").alias("ref"), "id", "user_id", "name", "address",
        "is_default", "created_at", F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("string").alias("action"),
        F.lit(None).cast("bigint").alias("profile_id"), F.lit(None).cast("string").alias("reason"),
        F.lit(False).alias("invalid"), F.lit(None).cast("bigint").alias("new_id"), F.col("user_id").alias("grp"),
        F.lit(0).alias("ord"), F.coalesce("n_other", F.lit(0)).cast("bigint").alias("n_other"))
    both = prof.unionByName(req)
    n = int(profiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    clustered = both.repartition(n, "grp").sortWithinPartitions("grp", "ord", "seq")
    # 64-bit ids travel as text: pandas turns nullable integer columns into floats.
    clustered = clustered.select(*[F.col(c).cast("string").alias(c) if c in _ID_COLUMNS else F.col(c)
                                   for c in clustered.columns])
    folded = clustered.mapInPandas(fold_partition, FOLD_SCHEMA)
    passed = untouched.unionByName(kept_out).select(
        F.concat(F.lit("id:"), F.col("id").cast("string")).alias("ref"), *PROFILE_COLUMNS)
    snapshot = folded.filter(F.col("kind") == "profile").select("ref", *PROFILE_COLUMNS).unionByName(passed)
    rejects = folded.filter(F.col("kind") == "reject").select("seq", "action", "profile_id", "user_id", "reason")
    return snapshot, rejects
