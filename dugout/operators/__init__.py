"""Generic operators over keyed, dated tables: calendar windows, as-of joins, keep-last
merges, side unpivot and pivot, chronological splits."""
