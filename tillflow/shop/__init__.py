"""Shop events: sessions, carts, funnels and dashboards."""
