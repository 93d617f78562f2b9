"""DataFrame transformations, from raw posts to marts, views and monitoring metrics."""
