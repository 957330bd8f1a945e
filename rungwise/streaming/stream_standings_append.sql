${snapshot_rows}
