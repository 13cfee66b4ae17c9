"""DataFrame operators: joins, statistics, components, clustering, prediction."""
