SELECT * FROM picked_snapshots
