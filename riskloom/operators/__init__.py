"""DataFrame operators: per-client history features, star assembly, profiling,
data-quality reports, ordered statistics and classification metrics."""
