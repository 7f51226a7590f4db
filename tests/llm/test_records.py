"""Web archives, conversation repair and Merkle proofs against plain versions,
on small rows made up for the tests."""

import hashlib
import io
import itertools
import random

import pytest
import zstandard
from pyspark.sql import functions as F

from quarry.llm import conversations, merkle, web_archives
from quarry.session import new_work_dir

PAGES = "page_id long, url string, payload binary, archive string"


def archived(spark, rows):
    folder = new_work_dir(spark, "test-archives")
    web_archives.write_archives(spark.createDataFrame([(*row, "clash") for row in rows], PAGES), folder)
    return folder


def test_archives_give_back_all_pages(spark):
    rng = random.Random(3)
    pages = [(i, f"http://example.org/{i}", rng.choice(["page ", "seite "]).encode() * rng.randrange(20, 90) + b"%d" % i)
             for i in range(300)]
    copy, short = b"\r\n\r\nsame\0" * 40, b"x" * 99
    pages += [(400, None, copy), (390, "http://a.example/ b\r\nWARC-Type: x", copy), (410, "", copy), (None, "u", copy),
              (401, "u", short), (402, "u", short), (403, "u", None), (404, "u", b""), (405, "u", rng.randbytes(3_000_000)),
              (406, "u", web_archives.SEPARATOR.encode() * 30)]
    folder = archived(spark, pages)
    found = {r["record_id"].removeprefix("urn:page:"): r for r in web_archives.read_archives(spark, folder).collect()}
    assert len(found) == len(pages)
    for page_id, _, payload in pages:
        payload = payload or b""
        row = found["" if page_id is None else str(page_id)]
        revisit = payload == copy and page_id != 390
        assert (row["record_type"], row["refers_to"]) == (("revisit", "urn:page:390") if revisit else ("response", None))
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == "sha256:" + hashlib.sha256(payload).hexdigest()
        assert row["payload"] == (None if revisit else payload)
    assert found["390"]["target_uri"] == "http://a.example/%20b%0D%0AWARC-Type:%20x"


def test_repeated_and_missing_rows_of_archives(spark):
    same = b"again " * 30
    folder = archived(spark, [(1, "u", same), (1, "u", same), (2, "u", same)])
    kinds = sorted((r["record_id"], r["record_type"]) for r in web_archives.read_archives(spark, folder).collect())
    assert kinds == [("urn:page:1", "response")] * 2 + [("urn:page:2", "revisit")]
    folder = archived(spark, [(None, "u", same), (None, "u", same)])
    assert [r["record_type"] for r in web_archives.read_archives(spark, folder, payloads=False).collect()] == ["response"] * 2
    assert web_archives.read_archives(spark, archived(spark, [])).count() == 0


def one_record(**changes):
    page = {"page_id": 1, "url": "u", "payload": b"text", "payload_bytes": 4, "refers_to": None,
            "payload_digest": hashlib.sha256(b"text").hexdigest()}
    return web_archives.record(page | changes, "2020-01-01T00:00:00Z")


def test_damaged_archives_are_refused():
    # Deliberately damaged records.
    good = one_record()
    assert web_archives.parse_record(good)["payload"] == b"text"
    for bad in (good[:-1], good + b"x", good.replace(b"WARC-Date", b"Date"), good.replace(b"text\r", b"tent\r"), b"GET /",
                one_record(payload_bytes=5), good.replace(b"\r\nContent-Length: ", b"\r\nContent-Length: -")):
        with pytest.raises(ValueError):
            web_archives.parse_record(bad)
    records = [one_record(url=f"http://example.org/{i}" * 9) for i in range(200)]
    frames = list(web_archives.archive_frames(records))
    data = b"".join(frames)
    assert len(frames) == 201 and list(web_archives.archive_records(io.BytesIO(data))) == records
    for bad in (data[:-3], data[:40], data[:2], data + b"more", data.replace(frames[7], frames[7][:-1] + b"?")):
        with pytest.raises(ValueError):
            list(web_archives.archive_records(io.BytesIO(bad)))
    packed = zstandard.compress(frames[0][8:])  # a dictionary may be compressed itself
    leading = frames[0][:4] + len(packed).to_bytes(4, "little") + packed
    assert list(web_archives.archive_records(io.BytesIO(leading + b"".join(frames[1:])))) == records


def cheapest_by_trial(initials, found):
    """Try every edit of every turn, with up to three insertions."""
    best = None
    for n_inserted in range(4):
        for audit in itertools.product("DIKR", repeat=len(initials) + n_inserted):
            if audit.count("I") != n_inserted:
                continue
            at, cost, roles = 0, 0, []
            for edit in audit:
                cost += conversations.COSTS[edit]
                if edit == "I":
                    roles.append("ua")
                    continue
                if edit != "D":
                    cost += 5 * (found[at] == "truncated") + 99 * (found[at] in ("blank", "duplicate"))
                    roles.append(initials[at] if edit == "K" else "ua")
                at += 1
            body = roles[1:] if len(roles) % 2 else roles
            fits = all(("ua"[i % 2]) in role for i, role in enumerate(body)) and \
                (len(roles) % 2 == 0 or (roles[0] == "s" and len(roles) > 1))
            if fits and cost < 99 and (best is None or (cost, "".join(audit)) < best):
                best = cost, "".join(audit)
    return best


def test_cheapest_edits_equal_trying_all():
    rng = random.Random(11)
    cases = [("", [])] + [("".join(rng.choice("suaua ") for _ in range(n)),
                           [rng.choice([None, None, None, "blank", "duplicate", "truncated"]) for _ in range(n)])
                          for n in (1, 2, 3, 4) for _ in range(25)]
    for initials, found in cases:
        assert conversations.cheapest_edits(list(initials), found) == cheapest_by_trial(initials, found), (initials, found)


def test_repair(spark):
    # Invented chat turns.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 4, "assistant", "Hello."), (1, 4, "assistant", "Hello."),
            (2, 3, "user", "Well?"), (2, None, "assistant", "First."), (3, 1, None, None), (4, 0, "user", "cut off"),
            (4, 1, "assistant", "Yes. \n"), (None, 0, "user", "Who?"), (None, 1, "user", "Me.")]
    df = spark.createDataFrame([(*row, 0) for row in rows], "conv_id long, turn long, role string, text string, cost int")
    found = {r["conv_id"]: r for r in conversations.repair(df).collect()}
    facts = {key: tuple(r)[1:8] for key, r in found.items()}
    assert facts == {1: (2, 0, 1, 0, 1, 2, "KKKD"), 2: (0, 0, 0, 0, 0, 2, "RR"), 3: (0, 1, 0, 0, 0, 2, "D"),
                     4: (0, 0, 0, 1, 0, 4, "DD"), None: (0, 0, 0, 0, 1, 1, "KR")}
    assert [tuple(t) for t in found[2]["turns"]] == [("user", "First."), ("assistant", "Well?")]
    assert found[3]["turns"] == []
    assert conversations.repair(df.limit(0)).count() == 0


def plain_root(leaves):
    """Root and each leaf's siblings, level by level."""
    level, places, proofs = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for i, place in enumerate(places):
            proofs[i] += level[place ^ 1:(place ^ 1) + 1]
        places = [place // 2 for place in places]
        level = [merkle.node(*level[i:i + 2]) for i in range(0, len(level), 2)]
    return level[0], proofs


@pytest.mark.parametrize("levels", [1, 2, merkle.BLOCK_LEVELS])
def test_proofs_equal_one_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)  # so that trees span several blocks
    monkeypatch.setattr(merkle, "BLOCK", 1 << levels)
    sizes = {None: 3, "": 1, "B": 13, "a": 32, "é": 6}
    rows = [(i * 7 % n if i else None, group, f"{i}{group}") for group, n in sizes.items() for i in range(n)]
    rows += [(2, "B", "again"), (2, "B", "again")]
    df = spark.createDataFrame(rows, "n long, lang string, text string") \
        .withColumn("leaf", merkle.leaf_digest([F.col("text"), F.lit(None).cast("int")]))
    found = merkle.prove(df, "lang", "n").select(
        "*", merkle.folded_root(F.col("leaf"), F.col("steps")).alias("folded"),
        merkle.folded_root(F.sha2("text", 256), F.col("steps")).alias("forged"),
        merkle.proof_digest(F.col("steps")).alias("proof")).collect()
    digest = lambda text: merkle.node(f"{len(text.encode())}:{text}-")
    trees = {}
    for group in sizes:
        ordered = sorted(((n is not None, n or 0, digest(text)) for n, g, text in rows if g == group))
        trees[group] = ([leaf for *_, leaf in ordered], *plain_root([leaf for *_, leaf in ordered]))
    root, above = plain_root([trees[group][1] for group in sizes])
    assert len(found) == len(rows)
    for row in found:
        leaves, subroot, proofs = trees[row["lang"]]
        siblings = [proofs[i] + above[list(sizes).index(row["lang"])] for i, leaf in enumerate(leaves) if leaf == row["leaf"]]
        assert (row["subroot"], row["root"], row["folded"]) == (subroot, root, root) and row["forged"] != root
        assert row["proof"] in [merkle.node(*some) for some in siblings]


def test_proofs_of_no_rows(spark):
    none = spark.createDataFrame([], "n long, lang string, leaf string")
    assert merkle.prove(none, "lang", "n").count() == 0


def test_missing_nodes_are_the_fewest():
    assert merkle.missing_nodes({0, 1, 2, 3}, 0, 4) == []
    assert merkle.missing_nodes({2, 3}, 0, 7) == [(1, 0), (2, 1)]
    assert merkle.missing_nodes({6}, 0, 7) == [(1, 2), (2, 0)]
    assert merkle.missing_nodes({1}, 2, 9) == [(2, 0), (3, 1)]
