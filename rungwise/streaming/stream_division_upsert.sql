${division_upsert}
