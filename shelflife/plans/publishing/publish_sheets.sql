-- needs: publish_reports
FROM publish_reports
