"""Landed responses, raw and processed file round trips."""

from __future__ import annotations

import datetime as dt
import json
import os

from marketlens.operators.cleaning import clean_snapshot
from marketlens.operators.indicators import enrich_snapshot
from marketlens.plans.extract import extract_job
from marketlens.sources.snapshot_files import (
    read_processed,
    read_raw_snapshots,
    write_processed,
    write_raw_snapshots,
)
from tests.rows import raw_frame, raw_row

RESPONSE_DDL = (
    "response_id BIGINT, landed_path STRING, requested_at TIMESTAMP_NTZ, "
    "landed_at TIMESTAMP_NTZ, http_status INT, vs_currency STRING, per_page INT, "
    "page INT, body STRING"
)


def _element(i, **over):
    # A made-up listing element; extra keys must be ignored.
    e = {"id": f"coin-{i}", "symbol": f"c{i}", "name": f"Coin {i}", "image": "x",
         "current_price": 1.5 + i, "market_cap": 1e9 * (10 - i), "market_cap_rank": i + 1,
         "total_volume": 1e6, "high_24h": 2.0 + i, "low_24h": 1.0 + i, "price_change_24h": 0.1,
         "price_change_percentage_1h_in_currency": 0.01,
         "price_change_percentage_24h_in_currency": -0.5,
         "price_change_percentage_7d_in_currency": 3.0, "circulating_supply": 1e7,
         "ath": 50.0, "ath_change_percentage": -80.0, "roi": None}
    e.update(over)
    return e


def _responses(spark):
    t = dt.datetime(2026, 9, 1, 8, 0, 0, 123456)
    good = json.dumps([_element(0), _element(1, market_cap="n/a", symbol=None), 5])
    rows = [
        (1, "p/good.json", t, t, 200, "usd", 10, 1, good),
        (2, "p/good-redelivered.json", t, t, None, "usd", 10, 1, good),
        (3, "p/error.json", t, t, 200, "usd", 10, 1, '{"status":{"error_code":429}}'),
        (4, "p/html.json", t, t, 503, "usd", 10, 1, "<html>busy</html>"),
        (5, "p/empty.json", t, t, 200, "usd", 10, 1, "[]"),
        (6, "p/cut.json", t, t, 200, "usd", 10, 1, good[:40]),
    ]
    return spark.createDataFrame(rows, RESPONSE_DDL)


def test_extract_writes_each_snapshot_once(spark, scratch):
    raw_dir = os.path.join(scratch, "raw")
    rows, preview = extract_job(_responses(spark), raw_dir, top_n=2)
    again, _ = extract_job(_responses(spark), raw_dir, top_n=2)
    back = read_raw_snapshots(spark, raw_dir)
    assert back.count() == 4 and rows.count() == 4 and preview.count() == 4
    assert sorted((r["batch_id"], r["src_pos"]) for r in back.collect()) == [
        ("p/good-redelivered.json", 0), ("p/good-redelivered.json", 1),
        ("p/good.json", 0), ("p/good.json", 1)]


def test_raw_round_trip_keeps_awkward_values(spark, scratch):
    # Made-up awkward text: commas, quotes, Unicode, trailing blanks, a ticker NA.
    raw_dir = os.path.join(scratch, "raw")
    ddl = ("batch_id STRING, src_pos BIGINT, coin_id STRING, symbol STRING, name STRING, "
           "current_price DOUBLE, market_cap DOUBLE, market_cap_rank BIGINT, total_volume DOUBLE, "
           "high_24h DOUBLE, low_24h DOUBLE, price_change_24h DOUBLE, pct_change_1h DOUBLE, "
           "pct_change_24h DOUBLE, pct_change_7d DOUBLE, circulating_supply DOUBLE, ath DOUBLE, "
           "ath_change_pct DOUBLE, extracted_at TIMESTAMP_NTZ")
    t = dt.datetime(2026, 9, 1, 8, 0, 0)
    rows = [
        ("2026-09-01", 0, "acme", "NA", 'Acme, "One" ', 0.1 + 0.2, 6.9e-08, 1, None, None, None,
         -0.0, 1.015, None, None, 1e15 / 3, None, None, t),
        ("2026-09-01", 1, None, "ÉTH", "Ünïcode  ", 1.0, 2.0, None, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0,
         9.0, 10.0, 11.0, 12.0, None),
        ("2026-09-01", 2, "", "", "", None, None, None, None, None, None, None, None, None,
         None, None, None, None, t),
    ]
    df = spark.createDataFrame(rows, ddl)
    write_raw_snapshots(df, raw_dir)
    back = read_raw_snapshots(spark, raw_dir)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_processed_output_is_replaced(spark, scratch):
    path = os.path.join(scratch, "processed")
    one = enrich_snapshot(clean_snapshot(raw_frame(spark, [raw_row(batch_id="a")])))
    two = enrich_snapshot(clean_snapshot(raw_frame(spark, [raw_row(batch_id="b", src_pos=3)])))
    write_processed(one, path)
    write_processed(two, path)
    back = read_processed(spark, path)
    assert [(r["batch_id"], r["src_pos"]) for r in back.collect()] == [("b", 3)]
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in two.collect())


def test_flat_raw_files_keep_file_order(spark, scratch):
    from marketlens.operators.cleaning import clean_snapshot
    from marketlens.sources.snapshot_files import FLAT_RAW_DDL, read_flat_raw_csv

    folder = os.path.join(scratch, "flat")
    os.makedirs(folder)
    header = ",".join(c.split(" ")[0] for c in FLAT_RAW_DDL.split(", "))
    # Made-up snapshot files in the flat layout: a gap-filled rank (42.0), a
    # missing 1h change, a quoted name with a comma and an asset listed twice.
    lines = [
        'zen,BTC,Zen,100.5,1000000000.0,1.0,5.0,101,99,1,0.5,1,2,10,200,-50,2026-03-15 15:47:21',
        'acme,ACM,"Acme, ""One""",,2000.0,42.0,1,2,1,0,,1,1,1,2,-1,2026-03-15 15:47:21',
        'acme,ACM,Acme,7,2000,42,1,2,1,0,1,1,1,1,2,-1,2026-03-15 15:47:21',
        'zen,BTC,Zen,100.4,1000000000,1,5,101,99,1,0.5,1,2,10,200,-50,2026-03-15 15:47:21',
    ]
    with open(os.path.join(folder, "crypto_20260315_211721.csv"), "w", encoding="utf-8") as fh:
        fh.write(header + "\n" + "\n".join(lines) + "\n")
    with open(os.path.join(folder, "crypto_20260316_080000.csv"), "w", encoding="utf-8") as fh:
        fh.write(header + "\n" + lines[0] + "\n")
    rows = read_flat_raw_csv(spark, folder, "crypto_*.csv")
    got = sorted((r["batch_id"], r["src_pos"], r["coin_id"], r["name"]) for r in rows.collect())
    assert got == [
        ("crypto_20260315_211721", 0, "zen", "Zen"),
        ("crypto_20260315_211721", 1, "acme", 'Acme, "One"'),
        ("crypto_20260315_211721", 2, "acme", "Acme"),
        ("crypto_20260315_211721", 3, "zen", "Zen"),
        ("crypto_20260316_080000", 0, "zen", "Zen"),
    ]
    clean = {(r["batch_id"], r["coin_id"]): r for r in clean_snapshot(rows).collect()}
    assert clean[("crypto_20260315_211721", "acme")]["current_price"] == 7.0
    assert clean[("crypto_20260315_211721", "acme")]["market_cap_rank"] == 42
    assert clean[("crypto_20260315_211721", "zen")]["current_price"] == 100.5
