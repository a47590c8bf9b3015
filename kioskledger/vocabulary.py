"""Arabic string constants used in exports, the registry and the printed report."""

# Export column headers, in sheet order.
SHEET_HEADERS = {
    "row_no": "م",
    "location": "الموقع",
    "machine_code": "كود الماكينة",
    "doc_type": "نوع الوثيقة",
    "doc_number": "رقم الوثيقة",
    "doc_owner": "صاحب الوثيقة",
    "issued_at": "تاريخ الاصدار",
    "applicant": "مقدم الطلب",
    "kinship": "صلة القرابة",
    "print_status": "حالة الطباعة",
}

# Print status of a cancelled attempt, registry category of the form kiosks, and the placeholder
# that a kiosk logs when the document number is missing.
CANCELLED_STATUS = "ملغية"
FORMS_CATEGORY = "استمارات"
PLACEHOLDER_DOC_NUMBER = "000000"

# Document types with dedicated columns in the wide ledger, in column order.
FORMS = {
    "form_125": "استمارة فئة 125 جنيه",
    "form_175": "استمارة فئة 175 جنيه",
    "form_50": "استمارة فئة 50 جنيه",
}

# Weekday names, starting with Monday.
ENGLISH_WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
ARABIC_WEEKDAYS = (
    "الاثنين",
    "الثلاثاء",
    "الأربعاء",
    "الخميس",
    "الجمعة",
    "السبت",
    "الأحد",
)

# Report labels for day status and machine deployment status.
DAY_STATUS_LABELS = {
    "working": "يوم شغل",
    "weekly_off": "عطلة اسبوعية",
    "holiday": "أجازة رسمية",
}
MACHINE_STATUS_LABELS = {
    "active": "نشطة",
    "inactive": "غير نشطة",
}

# Report headers for the wide ledger columns, in column order.
REPORT_TITLES = {
    "day": "تاريخ الاصدار",
    "day_name": "اليوم",
    "day_status": "حالة اليوم",
    "location": "الموقع",
    "machine_code": "كود الماكينة",
    "n_form_125": "استمارة فئة 125 جنيه",
    "n_form_175": "استمارة فئة 175 جنيه",
    "n_form_50": "استمارة فئة 50 جنيه",
    "n_total": "اجمالى عدد المصدرات",
    "machine_status": "حالة الماكينة",
    "comm_form_125": "النسبة 125",
    "comm_form_175": "النسبة 175",
    "comm_form_50": "النسبة 50",
    "earned": "اجمالى النسبة",
    "payable": "اجمالى النسبة المستحقة",
}
