"""Package snapshots and tracking histories: the weekly extract, reports and audits."""
