"""The command line runs bulk changes from Parquet files of change rows."""

from __future__ import annotations

import json

from cadenza.__main__ import main
from cadenza.sources.tables import Tables

from . import seed


def test_change_commands(spark, work_dir, capsys):
    root = seed.write_seed(spark, f"{work_dir}/tables")
    keys = f"{work_dir}/keys.parquet"
    spark.createDataFrame([("ph6001",), ("ph6999",)], "earner_id string").write.parquet(keys)
    main(["change", "delete", root, f"{work_dir}/deleted", "--table", "podcast_hosts", "--input", keys])
    assert json.loads(capsys.readouterr().out) == {"blocked": 1, "deleted": 1}

    mapping = f"{work_dir}/mapping.parquet"
    spark.createDataFrame([("al4001", "album-1")], "old string, new string").write.parquet(mapping)
    main(["change", "rekey", root, f"{work_dir}/rekeyed", "--table", "albums", "--input", mapping])
    assert json.loads(capsys.readouterr().out) == {"albums.album_id": 1, "songs.album_id": 2}
    songs = Tables(spark, f"{work_dir}/rekeyed")["songs"]
    assert sorted(r.album_id for r in songs.collect()) == ["al4002", "al4002", "album-1", "album-1"]

    deltas = f"{work_dir}/deltas.parquet"
    spark.createDataFrame([("pe7002", 3)], "episode_id string, delta long").write.parquet(deltas)
    main(["change", "increment", root, f"{work_dir}/inc", "--table", "podcast_episodes", "--input", deltas,
          "--column", "listen_count"])
    assert json.loads(capsys.readouterr().out) == {"rows": 2}
    assert spark.sparkContext._jsc is not None
