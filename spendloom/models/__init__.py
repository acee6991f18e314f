"""Machine learning jobs. Each trains on an earlier period or a labelled set, and scores the remaining data."""
