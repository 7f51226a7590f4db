"""DataFrame-to-DataFrame operators, grouped by subject: visit logs,
browser usage, vacancies, tag recommendation and device readings."""
