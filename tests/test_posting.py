import datetime as dt
import random

from giftledger.operators.posting import match_attempts

T0 = dt.datetime(2025, 11, 1)


def test_codes_asked_for_and_tried_over_and_over(spark):
    """Made-up log: one phone keeps asking for and trying the same two codes; each works once, for five minutes."""
    rng = random.Random(3)
    log = [(i, "+911234567890", rng.choice(["send", "verify"]), rng.choice(["1111", "2222", None]),
            T0 + dt.timedelta(seconds=rng.randrange(0, 6000, 20))) for i in range(600)]
    got = {r["id"]: (r["outcome"], r["consumed"]) for r in match_attempts(
        spark.createDataFrame(log, "id bigint, phone string, kind string, otp string, ts timestamp")).collect()}
    used, want = set(), {}
    for i, _, kind, otp, ts in sorted(log, key=lambda r: (r[4], r[0])):
        if kind == "verify":
            hit = {c for c, _, k, o, t in log if k == "send" and otp is not None and o == otp and c not in used
                   and t <= ts < t + dt.timedelta(minutes=5)}
            used |= hit
            want[i] = ("success" if hit else "failure", len(hit))
    assert got == want
