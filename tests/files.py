"""Builds small landed folders for tests."""

import os

import pandas as pd


def write_landed(root, files):
    """files: {relative name: (landed_at text, [records])}; each record is followed by a newline."""
    for name, (landed_at, records) in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            for r in records:
                fh.write(r.encode("utf-8") + b"\n")
        ts = pd.Timestamp(landed_at, tz="UTC").value
        os.utime(path, ns=(ts, ts))
    return root


def write_from_records(root, pdf, name_col="file_name", order_col="record_no", text_col="record"):
    """Rebuild the files of a landed-record table (pandas) under root."""
    files = {}
    for name, g in pdf.sort_values([name_col, order_col]).groupby(name_col):
        files[name] = (g["landed_at"].iloc[0].tz_convert("UTC").tz_localize(None).isoformat(), list(g[text_col]))
    return write_landed(root, files)


HEADER = "Id,ProductId,UserId,ProfileName,HelpfulnessNumerator,HelpfulnessDenominator,Score,Time,Summary,Text"
