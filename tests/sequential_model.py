"""A plain-Python, one-message-at-a-time model of the reconciliation rules.

It walks the log the way the service does: per stream, accepted messages form
bursts split by the quiet gap; at each flush (in global flush order) the
burst's valid photos join the stream's pending map and the burst's deciding
batch is matched reading by reading. It is slow and simple on purpose, and
serves as the brute-force reference for the Spark plans.
"""

from __future__ import annotations

import base64
import datetime as dt
import json
import re
from collections import defaultdict

GAP = dt.timedelta(seconds=2)
READINGS_TOPIC = "obra/campo/leituras"
PHOTO_ROOT = "obra/campo/fotos"
OWN_PREFIX = "obra/saida/piezometro"
BASE_URL = "http://fotos.exemplo.invalid:3001/ver-fotos/"
B64 = re.compile(r"[A-Za-z0-9+/_-]*={0,2}")


def strict_json(text):
    """(ok, value): exactly one RFC 8259 value, repeated keys rejected."""
    def pairs(items):
        keys = [k for k, _ in items]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(items)

    def no_constants(name):
        raise ValueError(name)
    try:
        return True, json.loads(text, object_pairs_hook=pairs, parse_constant=no_constants)
    except (ValueError, RecursionError):
        return False, None


def falsy(v):
    return v is None or v is False or v == "" or (
        isinstance(v, (int, float)) and not isinstance(v, bool) and v == 0)


def id_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return json.dumps(v)


def decode_photo(value):
    if not isinstance(value, dict):
        return None
    text = value.get("fotoBase64")
    if not isinstance(text, str) or not B64.fullmatch(text):
        return None
    body = text.rstrip("=")
    if len(body) % 4 == 1:
        return None
    if "=" in text and len(text) % 4 != 0:
        return None
    std = body.replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(std + "=" * (-len(std) % 4), validate=True)
    except ValueError:
        return None


def valid_batch(v):
    if not isinstance(v, dict) or not isinstance(v.get("Campo"), dict):
        return False
    for lst in v["Campo"].values():
        if lst is None:
            continue
        if not isinstance(lst, list) or not all(isinstance(r, dict) for r in lst):
            return False
    return True


def run(messages, store_ids):
    """messages: iterable of dicts with seq, stream_id, ts, topic, payload.

    Returns dict with readings, batches, matches, pending, rejected, bursts.
    """
    rejected = {}
    accepted = defaultdict(list)
    for m in messages:
        t = m["topic"]
        if t.startswith(OWN_PREFIX):
            continue
        if not (t == READINGS_TOPIC or t == PHOTO_ROOT or t.startswith(PHOTO_ROOT + "/")):
            continue
        kind = "readings" if "leituras" in t else "photo"
        ok, value = strict_json(m["payload"])
        if not ok:
            rejected[m["seq"]] = "invalid_json"
            continue
        if kind == "photo" and value is None:
            rejected[m["seq"]] = "null_photo"
            continue
        accepted[m["stream_id"]].append(dict(m, kind=kind, value=value,
                                             photo_id=t.rsplit("/", 1)[-1] if kind == "photo" else None))
    bursts = []
    for stream, rows in accepted.items():
        rows.sort(key=lambda r: (r["ts"], r["seq"]))
        cur = []
        for r in rows:
            if cur and r["ts"] - cur[-1]["ts"] > GAP:
                bursts.append((stream, cur))
                cur = []
            cur.append(r)
        if cur:
            bursts.append((stream, cur))
    plan = []
    for stream, rows in bursts:
        flush = rows[-1]["ts"] + GAP
        photos = []
        for r in sorted((r for r in rows if r["kind"] == "photo"), key=lambda r: r["seq"]):
            content = decode_photo(r["value"])
            if content is None:
                rejected[r["seq"]] = "invalid_photo"
            else:
                photos.append((r["photo_id"], r["seq"], content, r["ts"]))
        readings_msgs = [r for r in rows if r["kind"] == "readings"]
        batch = None
        if readings_msgs:
            d = max(readings_msgs, key=lambda r: r["seq"])
            if not falsy(d["value"]):
                if valid_batch(d["value"]):
                    batch = d
                else:
                    rejected[d["seq"]] = "invalid_batch"
        plan.append((flush, batch["seq"] if batch else rows[0]["seq"], stream, rows, photos, batch))
    plan.sort(key=lambda p: (p[0], p[1]))
    pending = defaultdict(dict)
    store = {i: None for i in store_ids}
    out_readings, matches, batches, steps, overwrites, waits = [], [], [], [], [], []
    for flush, _, stream, rows, photos, batch in plan:
        before = len(pending[stream])
        for pid, seq, content, ts in photos:
            pending[stream][pid] = (seq, content, ts)
        n_matched = len(matches)
        step = (stream, rows[0]["seq"], before, len({p[0] for p in photos}))
        if batch is None:
            steps.append(step + (0, len(pending[stream])))
            continue
        campo = batch["value"]["Campo"]
        n_new = 0
        n = 0
        for cat_pos, (cat, lst) in enumerate(campo.items()):
            for pos, r in enumerate(lst or []):
                n += 1
                rid = id_text(r.get("id"))
                photo_seq = None
                if rid is not None and rid in pending[stream]:
                    photo_seq, content, uploaded = pending[stream].pop(rid)
                    source = "new"
                    if rid in store:
                        overwrites.append((photo_seq, rid, store[rid]))
                    waits.append((photo_seq, stream, batch["seq"], uploaded, flush))
                    store[rid] = photo_seq
                    matches.append((stream, batch["seq"], cat_pos, pos, rid, photo_seq))
                    n_new += 1
                elif rid is not None and rid in store:
                    source = "stored"
                elif isinstance(r.get("caminho_imagem"), str) and r["caminho_imagem"] != "":
                    source = "carried"
                else:
                    source = "none"
                url = (BASE_URL + rid + ".jpg" if source in ("new", "stored")
                       else r.get("caminho_imagem") if source == "carried" else None)
                out_readings.append((stream, batch["seq"], flush, cat, cat_pos, pos, rid, source,
                                     photo_seq, url))
        batches.append((stream, batch["seq"], flush, n, n_new))
        steps.append(step + (len(matches) - n_matched, len(pending[stream])))
    pend = [(s, pid, seq) for s, m in pending.items() for pid, (seq, _, _) in m.items()]
    return {"readings": out_readings, "matches": matches, "pending": pend, "rejected": rejected,
            "batches": batches, "store": store, "bursts": bursts, "steps": steps,
            "overwrites": overwrites, "waits": waits}
