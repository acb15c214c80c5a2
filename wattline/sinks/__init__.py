"""Table writers: appends with run stamps, keyed merges, full reloads, partition replacement,
CSV exports and compaction. Each stateful writer has a pure ``(target, batch) -> new target``
form, and publishes a new version atomically."""
