"""Reports and models built on cleaned samples and historical hourly means."""
