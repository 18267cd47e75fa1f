"""Record matching for manually maintained lists: unmatched codes, fuzzy names and reissued SKUs."""
